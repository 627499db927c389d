"""Helpers for running NumPy code on bounded-size chunks inside Spark tasks."""

import io
import re
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shelfstats.sources import files
from shelfstats.sources.scratch import materialize, scratch_path
from shelfstats.sources.sizes import max_shuffle_tasks

# Intermediate arrays use tens of bytes of memory per byte of text.
CHUNK_BYTES = 2**20

_MIN_FAIR_SHARE_ROWS = 256
_MIN_ROWS_PER_TASK = 4_096

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to all current and future executors through the shared scratch directory."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    # A package imported from an archive was submitted with --py-files and is already on the executors.
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        path = files.qualify_path(spark, scratch_path(spark, "library") + ".zip")
        files.create_file_atomically(spark, path, zip_buffer.getvalue())
        sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to whole texts, about ``chunk_bytes`` at a time.

    Nulls are passed as empty strings.
    """
    ship_library(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_string())
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        return pa.concat_arrays(
            [func(texts[chunk].fill_null("")) for chunk in chunks(sizes, chunk_bytes)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


def get_rows_per_task(materialized_df: DataFrame) -> int:
    """Return the rows per task for an even shuffle of a materialized table. Larger groups are worth splitting."""
    return max(
        materialized_df.count() // max_shuffle_tasks(materialized_df.sparkSession),
        _MIN_FAIR_SHARE_ROWS,
    )


def materialize_sized(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce ``df`` for a workload of about ``n_rows`` rows and materialize it, avoiding tiny tasks and files."""
    return materialize(df.coalesce(n_rows // _MIN_ROWS_PER_TASK + 1))


def chunks(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_into_blocks(
    text: pa.Array, boundary_pattern: re.Pattern[bytes], block_bytes: int
) -> list[pa.Array]:
    """Split a single-element text array into zero-copy, single-element blocks.

    Each block ends at the first match of ``boundary_pattern`` at least ``block_bytes`` from its start.
    """
    data = get_bytes_and_offsets(text)[0]
    block_starts = [0]
    while match := boundary_pattern.search(data.data, block_starts[-1] + block_bytes):
        block_starts.append(match.start())
    blocks = to_binary_array(data, np.array([*block_starts, len(data)]))
    return [blocks.slice(index, 1) for index in range(len(blocks))]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each pair of start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data buffer, and the offsets of its values."""
    _, offset_buffer, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the slices of ``data`` between consecutive offsets as a zero-copy Arrow binary array."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )
