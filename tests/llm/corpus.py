"""Small test corpora and helpers. All texts are synthetic."""

import random
import tracemalloc
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = [
    "payload",
    "score",
    "Predicted",
    "size",
    "rank",
    "row",
    "node",
    "root",
    "path",
    "matches",
    "offset",
    "a.b",
]


def generate_prose(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne tu ra shi po de van"
) -> str:
    """Generate sentences of random words built from ``syllables``."""
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 8 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Return ``(doc_id, text)`` rows covering null, empty, very long and duplicate values."""
    long_text = generate_prose(random.Random(0), long_text_words)
    texts = [None, "", " \t\n", "?! 42", "x", "y" * 70_000, "é\0😀 中文", long_text]
    return [
        *enumerate(texts, -3),
        (7, "twice the same"),
        (7, "twice the same"),
        (None, "no id"),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(("text", *extra_columns), pa.string())}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_labels_df(
    spark: SparkSession, label_col: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and an integer label column."""
    schema = pa.schema({"doc_id": pa.int64(), label_col: pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CONFLICTING_COLUMNS``, each set to the literal "mine"."""
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def measure_peak_memory(func: Callable[[], pa.Array]) -> tuple[pa.Array, int]:
    """Call ``func`` and return its result and the peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def brute_force_components(ids: list, has_edge) -> list:
    """Return the minimum non-null id in each index's connected component, by checking all pairs of indices."""
    components = [{index} for index in range(len(ids))]
    for i in range(len(ids)):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for index in merged:
                    components[index] = merged
    return [
        min((ids[index] for index in component if ids[index] is not None), default=None)
        for component in components
    ]
