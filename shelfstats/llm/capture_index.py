"""Build an archive's capture index, ordered by URL key and time, using an external merge sort.

Each task sorts its input records in bounded runs and splits the runs into blocks by key range. A task then merges all
runs of one range with a loser tree, holding one block per run in memory (Knuth, "The Art of Computer Programming",
volume 3, sections 5.4.1 and 5.4.6). A URL with very many captures is split across ranges.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfstats.llm.payload import PAYLOAD, unpack_payload, pack_payload
from shelfstats.llm.sampling import sample_by_hash
from shelfstats.llm.tasks import ship_library
from shelfstats.sources.scratch import materialize
from shelfstats.sources.sizes import max_shuffle_tasks

RUN_ROWS = 100_000
BLOCK_ROWS = 256

_SAMPLES_PER_RANGE = 16
_ROWS_PER_BATCH = 10_000
# Skips the scheme, the user, "www." and a default port, and captures the host, any other port, the path and the query.
_URL_PARTS_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
    r"([^/?#:]*)(?::(?:80|443)\b)?(:[^/?#]*)?([^?#]*)\??([^#]*)"
)
_MERGED_SCHEMA = pa.schema(
    {
        "entry": "string",
        "url_key": "string",
        "position": "int64",
        "capture_number": "int64",
    }
)
_BLOCK_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        "follows": pa.binary(),
        "run": pa.int64(),
        "start": pa.int64(),
        "is_last": pa.bool_(),
        "continued": pa.int64(),
        "keys": pa.list_(pa.binary()),
        "entries": pa.list_(pa.string()),
    }
)

IndexEntry = tuple[bytes, str]


def url_key(url: Column) -> Column:
    """Canonicalize a URL into a SURT-style key, so that equivalent URLs match and a site's pages sort together.

    ``https://www.Example.org:443/a/?y=2&x=1#top`` becomes ``org,example)/a?x=1&y=2``. Null is treated as empty.
    """
    lowercase_url = F.lower(F.coalesce(url, F.lit("")))
    host, port, path, query = (
        F.regexp_extract(lowercase_url, _URL_PARTS_PATTERN, group)
        for group in range(1, 5)
    )
    sorted_query = F.concat(
        F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&")
    )
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        port,
        F.lit(")/"),
        F.btrim(path, F.lit("/")),
        F.when(query == "", "").otherwise(sorted_query),
    )


def build_capture_index(
    records: DataFrame, run_rows: int = RUN_ROWS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``url_key``, the zero-based global ``position`` and the zero-based ``capture_number`` within each URL.

    ``records`` is the output of :func:`~shelfstats.llm.warc.read_archives`, without payloads. Rows are sorted by URL
    key and ``date``, nulls first, with ties broken by ``file`` and ``offset``. Each output partition contains complete
    key ranges. Duplicate rows get consecutive positions, and existing columns with the added names are overwritten.
    """
    spark = records.sparkSession
    ship_library(spark)
    location = F.concat_ws("@", "file", F.lpad(F.col("offset").cast("string"), 19, "0"))
    sort_key = F.concat_ws(
        "\0",
        F.translate(url_key(F.col("url")), "\0", ""),
        F.coalesce("date", F.lit("")),
        location,
    )
    entries = materialize(
        records.select(
            sort_key.cast("binary").alias("key"),
            F.to_json(pack_payload()).alias("entry"),
        )
    )

    sample = sample_by_hash(
        entries.select("key"),
        entries.count(),
        _SAMPLES_PER_RANGE * max_shuffle_tasks(spark),
        "key",
    ).collect()
    cuts = sorted(
        set(
            sorted(bytes(row.key) for row in sample)[
                _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
            ]
        )
    )
    sort_runs = partial(
        _build_sorted_runs, cuts=cuts, run_rows=run_rows, block_rows=block_rows
    )
    blocks = materialize(
        entries.mapInArrow(sort_runs, from_arrow_schema(_BLOCK_SCHEMA))
    )
    starts = _compute_range_starts(blocks, cuts)

    # The merge needs a block once it has consumed the preceding key in its run (``follows``), so sort blocks by that key.
    sorted_blocks = blocks.repartitionByRange("range").sortWithinPartitions(
        "range", "follows", "run", "start"
    )
    merged = sorted_blocks.mapInArrow(
        partial(_merge_ranges, starts=starts), from_arrow_schema(_MERGED_SCHEMA)
    )
    return unpack_payload(
        merged.withColumn(PAYLOAD, F.from_json("entry", records.schema)),
        *_MERGED_SCHEMA.names[1:],
    )


def merge_runs(runs: list[Iterator[IndexEntry]]) -> Iterator[IndexEntry]:
    """K-way merge runs that are sorted by each entry's first field, breaking ties in favour of the earlier run.

    Each internal node of the loser tree stores the loser of its comparison. After the winning run advances, its next
    entry is compared only with the losers on the path from its leaf to the root, one per level.
    """
    n_runs = len(runs)

    def next_candidate(run_index: int) -> tuple:
        entry = next(runs[run_index], None)
        return (
            (True, b"", run_index, None)
            if entry is None
            else (False, entry[0], run_index, entry)
        )

    losers = [None] * n_runs
    winners = [None] * n_runs + [
        next_candidate(run_index) for run_index in range(n_runs)
    ]
    for node in reversed(range(1, n_runs)):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if runs else (True,)
    while not winner[0]:
        _, _, run_index, entry = winner
        yield entry
        winner = next_candidate(run_index)
        node = (n_runs + run_index) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def _extract_url(key: bytes) -> bytes:
    return key.partition(b"\0")[0]


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], cuts: list[bytes], run_rows: int, block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield sorted runs split into blocks. ``continued`` counts the entries whose URL continues in the next range."""
    entries = chain.from_iterable(
        zip(batch["key"].to_pylist(), batch["entry"].to_pylist()) for batch in batches
    )
    for run_index, run_entries in enumerate(batched(entries, run_rows)):
        keys, values = zip(*sorted(run_entries))
        run_id = TaskContext.get().partitionId() << 32 | run_index
        blocks = []
        for range_index, (low, high) in enumerate(
            pairwise([0, *(bisect_left(keys, cut) for cut in cuts), len(keys)])
        ):
            continued_start = (
                bisect_left(keys, _extract_url(cuts[range_index]), low, high)
                if range_index < len(cuts)
                else high
            )
            for start in range(low, high, block_rows):
                stop = min(start + block_rows, high)
                previous_key = keys[start - 1] if start > low else None
                header = (
                    range_index,
                    previous_key,
                    run_id,
                    start,
                    stop == high,
                    max(stop - max(start, continued_start), 0),
                )
                blocks.append((*header, keys[start:stop], values[start:stop]))
        yield pa.record_batch(list(zip(*blocks)), schema=_BLOCK_SCHEMA)


def _compute_range_starts(
    blocks: DataFrame, cuts: list[bytes]
) -> list[tuple[int, bytes | None, int]]:
    """Return each range's start position, its lower-boundary URL and that URL's capture count in earlier ranges."""
    total_rows = (
        blocks.groupBy("range").agg(F.sum(F.size("keys")), F.sum("continued")).collect()
    )
    totals_by_range = {
        range_index: (size, n_continued)
        for range_index, size, n_continued in total_rows
    }
    starts = [(0, None, 0)]
    for range_index, url in enumerate(map(_extract_url, cuts)):
        (position, previous_url, n_captures), (size, n_continued) = starts[
            -1
        ], totals_by_range.get(range_index, (0, 0))
        starts.append(
            (position + size, url, n_continued + n_captures * (url == previous_url))
        )
    return starts


def _merge_ranges(
    batches: Iterator[pa.RecordBatch], starts: list[tuple]
) -> Iterator[pa.RecordBatch]:
    blocks = (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(batch.num_rows)
    )
    for range_index, range_blocks in groupby(blocks, itemgetter("range")):
        for rows in batched(
            _number_entries(merge_runs(_open_runs(range_blocks)), *starts[range_index]),
            _ROWS_PER_BATCH,
        ):
            yield pa.record_batch(list(zip(*rows)), schema=_MERGED_SCHEMA)


def _open_runs(blocks: Iterator[dict]) -> list[Iterator[IndexEntry]]:
    """Return an iterator per run in a range. Expects each run's first block, then the rest in consumption order."""
    first_blocks = []
    while (block := next(blocks, None)) and block["follows"] is None:
        first_blocks.append(block)
    remaining_blocks = chain([block], blocks)

    def iter_entries(current_block: dict) -> Iterator[IndexEntry]:
        yield from zip(current_block["keys"], current_block["entries"])
        while not current_block["is_last"]:
            current_block = next(remaining_blocks)
            yield from zip(current_block["keys"], current_block["entries"])

    return [iter_entries(first_block) for first_block in first_blocks]


def _number_entries(
    entries: Iterable[IndexEntry],
    first_position: int,
    url: bytes | None,
    capture_number: int,
) -> Iterator[tuple]:
    for position, (key, entry) in enumerate(entries, first_position):
        if (entry_url := _extract_url(key)) != url:
            url, capture_number = entry_url, 0
        yield entry, url.decode(errors="replace"), position, capture_number
        capture_number += 1
