"""Test helpers for building small conversation tables and a brute-force reference trie."""

import hashlib

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
NODE_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def make_conversation_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from ``(conv_id, turn, role, text)`` tuples."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def brute_force_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Return the trie of ``(role, text)`` turns as sorted ``NODE_COLUMNS`` tuples.

    Leaf counts and saved tokens are summed over each node's subtree.
    """
    ids_by_prefix, child_counts = {}, {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for prefix in filter(None, ids_by_prefix):
        child_counts[prefix[:-1]] = child_counts.get(prefix[:-1], 0) + 1
    leaf_counts = dict.fromkeys(ids_by_prefix, 0)
    saved_tokens = dict.fromkeys(ids_by_prefix, 0)
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += prefix not in child_counts
            saved_tokens[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
            )

    def build_node_row(prefix: tuple, ids: list[int]) -> tuple:
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        counts = (
            len(ids),
            child_counts.get(prefix, 0),
            leaf_counts[prefix],
            saved_tokens[prefix],
        )
        parent_conv_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        return (
            ids[0],
            len(prefix),
            parent_conv_id,
            *counts,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return sorted(build_node_row(prefix, ids) for prefix, ids in ids_by_prefix.items())
