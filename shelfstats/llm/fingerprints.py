"""Document fingerprints as Merkle trees: paragraphs are hashed into sections, and sections into a root.

Equal roots mean equal texts. When two roots differ, the comparison descends only into the sections that differ, and the
differing paragraphs within them contain the edits. Each paragraph also stores a checksum per phrase, which localizes an
edit even when the text is one long paragraph. Trees can be stored and compared later without the original texts.

A paragraph is a line plus its trailing line breaks. A section ends at a blank line or before a ``#`` heading. So that
text with neither still has sections, one also ends after about every eighth paragraph, selected by its hash. Unlike a
fixed count, this leaves the other sections unchanged when a paragraph is inserted. A phrase is a sentence; a long
sentence is split after each word that takes the current phrase past 64 code points. In long runs without a sentence
terminator, that count restarts at content-defined boundaries, so an insertion only shifts splits up to the next one.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfstats.llm.tasks import ship_library, make_text_udf
from shelfstats.llm.words import mix_hash32

_DIGEST_BYTES = 16
_CHECKSUM_BYTES = 8
_PARAGRAPHS_PER_SECTION = 8
_PARAGRAPH_PATTERN = re.compile(rb"[^\n]*\n[\r\n]*")
_PHRASE_PATTERN = re.compile(
    r"(?!\Z)[^.!?。！？]{0,64}+[^\s。！？]{0,64}+[。！？]*+\s*+"
)
_MIN_RUN_ON_CHARS = 512
_RUN_ON_PATTERN = re.compile(rf"(?<![^.!?。！？])[^.!?。！？]{{{_MIN_RUN_ON_CHARS},}}+")
_ANCHOR_WINDOW, _ANCHOR_SPACING = 16, 32

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_COMPARISON_TYPE = pa.struct(
    {
        "is_equal": pa.bool_(),
        "likeness": pa.float64(),
        "removed": _SPANS_TYPE,
        "added": _SPANS_TYPE,
    }
)
_MERKLE_TREE_TYPE = pa.struct(
    {
        "root": pa.string(),
        "sections": pa.binary(),
        "section_ends": pa.list_(pa.int32()),
        "paragraphs": pa.binary(),
        "paragraph_ends": pa.list_(pa.int32()),
        "phrases": pa.binary(),
        "lengths": pa.list_(pa.int32()),
    }
)


def with_merkle_trees(docs: DataFrame, **text_cols: str) -> DataFrame:
    """Add a Merkle tree column for each given text column, e.g. ``with_merkle_trees(docs, tree="text")``.

    A tree is a struct with the hex ``root``, the digests of its ``sections``, ``paragraphs`` and ``phrases``, the
    cumulative paragraph counts in ``section_ends``, the cumulative phrase counts in ``paragraph_ends``, and the phrase
    ``lengths`` in code points. Null text is treated as empty. Rows are hashed independently, without a shuffle, and
    existing columns with the given names are replaced.
    Each text is loaded whole, so task memory grows with the longest text.
    """

    def build_trees(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                _build_merkle_tree(text)
                for text in batch.cast(pa.large_binary()).to_pylist()
            ],
            _MERKLE_TREE_TYPE,
        )

    tree_udf = make_text_udf(
        docs.sparkSession, build_trees, from_arrow_type(_MERKLE_TREE_TYPE)
    )
    return docs.withColumns(
        {name: tree_udf(text_col) for name, text_col in text_cols.items()}
    )


def compare_merkle_trees(df: DataFrame, old_col: str, **new_cols: str) -> DataFrame:
    """Compare ``old_col`` with each given tree column, e.g. ``compare_merkle_trees(df, "before", diff="after")``.

    Each comparison is added as a struct column. ``is_equal`` is true if the texts are equal. ``likeness`` is the
    fraction of both texts' code points that lie in phrases they share in the same order, or 1 for two empty texts.
    ``removed`` and ``added`` list the remaining ``start:end`` code point spans in the old and new text respectively.
    A null tree is treated as the tree of an empty text.
    """
    ship_library(df.sparkSession)

    def compare_batch(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        return pa.array(
            [
                _diff_trees(_deserialize_tree(old), _deserialize_tree(new))
                for old, new in zip(old_trees, new_trees)
            ],
            _COMPARISON_TYPE,
        )

    compare_udf = F.arrow_udf(compare_batch, from_arrow_type(_COMPARISON_TYPE))
    return df.withColumns(
        {name: compare_udf(old_col, new_col) for name, new_col in new_cols.items()}
    )


def _digest(content: bytes, level: bytes) -> bytes:
    """Hash with domain separation by tree level, so a paragraph cannot be mistaken for a section or a root."""
    return blake2b(content, digest_size=_DIGEST_BYTES, person=level).digest()


def _build_merkle_tree(text: bytes) -> dict:
    # Append a line break so the last paragraph hashes the same as it would if more text followed.
    paragraphs = _PARAGRAPH_PATTERN.findall(text + b"\n") if text else []
    leaves = [_digest(paragraph, b"paragraph") for paragraph in paragraphs]
    section_ends = [
        end
        for end, (paragraph, leaf, next_paragraph) in enumerate(
            zip(paragraphs, leaves, [*paragraphs[1:], b"#"]), 1
        )
        if paragraph.endswith((b"\n\n", b"\n\r\n"))
        or next_paragraph[:1] == b"#"
        or leaf[0] % _PARAGRAPHS_PER_SECTION == 0
    ]
    sections = b"".join(
        _digest(b"".join(leaves[start:end]), b"section")
        for start, end in pairwise([0, *section_ends])
    )
    phrases, paragraph_ends = [], []
    for paragraph in paragraphs:
        phrases += _split_phrases(paragraph.decode(errors="replace"))
        paragraph_ends.append(len(phrases))
    lengths = list(map(len, phrases))
    return {
        "root": _digest(sections, b"document").hex(),
        "sections": sections,
        "section_ends": section_ends,
        "paragraphs": b"".join(leaves),
        "paragraph_ends": paragraph_ends,
        "phrases": b"".join(map(xxhash.xxh3_64_digest, map(str.encode, phrases))),
        "lengths": [*lengths[:-1], lengths[-1] - 1] if lengths else [],
    }


def _split_phrases(paragraph: str) -> list[str]:
    if (
        len(paragraph) < _MIN_RUN_ON_CHARS
        or max(map(len, paragraph.split("."))) < _MIN_RUN_ON_CHARS
    ):
        return _PHRASE_PATTERN.findall(paragraph)
    anchors = (
        match.start() + offset
        for match in _RUN_ON_PATTERN.finditer(paragraph)
        for offset in _find_chunk_boundaries(match[0])
    )
    chunks = pairwise([0, *anchors, len(paragraph)])
    return [
        phrase
        for start, end in chunks
        for phrase in _PHRASE_PATTERN.findall(paragraph, start, end)
    ]


def _find_chunk_boundaries(text: str) -> list[int]:
    """Find content-defined boundaries with a rolling hash, skipping candidates within a window of the previous one."""
    prefix_sums = np.cumsum(
        mix_hash32(np.frombuffer(text.encode("utf-32-le"), np.uint32)), dtype=np.uint32
    )
    candidates = np.flatnonzero(
        mix_hash32(prefix_sums[_ANCHOR_WINDOW:] - prefix_sums[:-_ANCHOR_WINDOW])
        % _ANCHOR_SPACING
        == 0
    )
    return (
        candidates[np.diff(candidates, prepend=-_ANCHOR_WINDOW) >= _ANCHOR_WINDOW]
        + _ANCHOR_WINDOW
        + 1
    ).tolist()


def _deserialize_tree(tree: pa.StructScalar) -> dict:
    """Convert a stored tree to the :func:`_build_merkle_tree` format. Lists are read via NumPy, which is far faster."""
    if not tree.is_valid:
        return _build_merkle_tree(b"")
    return {
        name: (
            value.values.to_numpy().tolist()
            if isinstance(value, pa.ListScalar)
            else value.as_py()
        )
        for name, value in tree.items()
    }


def _diff_trees(old: dict, new: dict) -> tuple:
    if old["root"] == new["root"]:
        return True, 1.0, [], []
    removed, added = [], []
    for old_paragraphs, new_paragraphs in _diff_paragraphs(old, new):
        old_phrases = _child_range(old["paragraph_ends"], old_paragraphs)
        new_phrases = _child_range(new["paragraph_ends"], new_paragraphs)
        for removed_range, added_range in _iter_unmatched_ranges(
            _match_by_digest(
                old["phrases"],
                old_phrases,
                new["phrases"],
                new_phrases,
                _CHECKSUM_BYTES,
            ),
            old_phrases,
            new_phrases,
        ):
            removed.append(removed_range)
            added.append(added_range)
    removed, added = _to_char_spans(old, removed, added), _to_char_spans(
        new, added, removed
    )
    changed_chars = sum(end - start for start, end in removed + added)
    return (
        False,
        1 - changed_chars / (sum(old["lengths"]) + sum(new["lengths"])),
        removed,
        added,
    )


def _diff_paragraphs(old: dict, new: dict) -> Iterator[tuple[range, range]]:
    """Yield each changed range of old paragraphs with its replacement. Equal sections are matched as a whole."""
    old_sections = _section_ranges(old)
    new_sections = _section_ranges(new)
    section_matches = _match_by_digest(
        old["sections"],
        range(len(old_sections)),
        new["sections"],
        range(len(new_sections)),
    )
    matches = {
        i: j
        for old_idx, new_idx in section_matches.items()
        for i, j in zip(old_sections[old_idx], new_sections[new_idx])
    }
    old_nodes = range(len(old["paragraph_ends"]))
    new_nodes = range(len(new["paragraph_ends"]))
    matches |= _match_by_digest(
        old["paragraphs"],
        _unmatched_nodes(old_nodes, matches),
        new["paragraphs"],
        _unmatched_nodes(new_nodes, matches.values()),
    )
    return _iter_unmatched_ranges(matches, old_nodes, new_nodes)


def _section_ranges(tree: dict) -> list[range]:
    return [range(start, end) for start, end in pairwise([0, *tree["section_ends"]])]


def _child_range(ends: list[int], parents: range) -> range:
    return range(
        *(ends[bound - 1] if bound else 0 for bound in (parents.start, parents.stop))
    )


def _match_by_digest(
    old_digests: bytes,
    old_nodes: Iterable[int],
    new_digests: bytes,
    new_nodes: list[int] | range,
    width: int = _DIGEST_BYTES,
) -> dict[int, int]:
    """Map old nodes to new nodes with the same digest, pairing duplicates in order of occurrence."""
    nodes_by_digest = defaultdict(list)
    for j in reversed(new_nodes):
        nodes_by_digest[new_digests[j * width : (j + 1) * width]].append(j)
    return {
        i: candidates.pop()
        for i in old_nodes
        if (candidates := nodes_by_digest.get(old_digests[i * width : (i + 1) * width]))
    }


def _unmatched_nodes(nodes: range, matched: Iterable[int]) -> list[int]:
    return sorted(set(nodes).difference(matched))


def _longest_increasing_subsequence(matches: dict[int, int]) -> list[tuple[int, int]]:
    """Return the longest sequence of matches that increases in both indices. The rest are nodes that moved."""
    tails, chains = [], [None]
    for i, j in sorted(matches.items()):
        length = bisect_left(tails, j)
        tails[length : length + 1], chains[length + 1 : length + 2] = [j], [
            ((i, j), chains[length])
        ]
    subsequence, link = [], chains[-1]
    while link:
        pair, link = link
        subsequence.append(pair)
    return subsequence[::-1]


def _iter_unmatched_ranges(
    matches: dict[int, int], old_nodes: range, new_nodes: range
) -> Iterator[tuple[range, range]]:
    """Yield the old and new node ranges between consecutive in-order matches. Either range may be empty."""
    aligned = [
        (old_nodes.start - 1, new_nodes.start - 1),
        *_longest_increasing_subsequence(matches),
        (old_nodes.stop, new_nodes.stop),
    ]
    for (i, j), (next_i, next_j) in pairwise(aligned):
        if next_i > i + 1 or next_j > j + 1:
            yield range(i + 1, next_i), range(j + 1, next_j)


def _to_char_spans(
    tree: dict, phrase_ranges: list[range], other_ranges: list[range]
) -> list[tuple[int, int]]:
    """Convert phrase ranges to code point spans. Lines past the other text's end include the preceding line break."""
    starts = [0, *accumulate(tree["lengths"])]
    spans = []
    for phrase_range, other_range in zip(phrase_ranges, other_ranges):
        if phrase_range:
            is_appended = (
                not other_range
                and phrase_range.start > 0
                and phrase_range.stop == len(tree["lengths"])
            )
            spans.append(
                (starts[phrase_range.start] - is_appended, starts[phrase_range.stop])
            )
    return spans
