"""Mix data sources according to target weights.

Each source gets a word budget. It is repeated for as many full epochs as the budget allows, and the remainder is filled
by weighted sampling without replacement: Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006).
Each document gets an exponential random key divided by its quality weight, and documents are selected in ascending key
order until the budget is met.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.llm.payload import PAYLOAD, unpack_payload, pack_payload
from shelfstats.llm.sampling import uniform
from shelfstats.llm.tasks import get_rows_per_task, get_bytes_and_offsets, make_text_udf
from shelfstats.operators.skew import (
    RangeSlicer,
    skew_join,
    with_row_number,
    scan,
    total,
)
from shelfstats.sources.scratch import materialize

SourceWeights = Mapping[str | None, float] | Sequence[float]

_MIN_QUALITY = 1e-9


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    *,
    share: float = 1.0,
    max_epochs: float = 3.0,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, source, copies`` for each row, with sizes in words.

    ``weights`` is either a mapping from source to weight (0 if absent), or a sequence assigned round-robin to the
    sources in code point order, nulls last. The total budget, ``share`` of all words, is split by weight. Each
    ``target`` is capped at ``max_epochs`` times its source's size, and the excess is redistributed to the other
    sources. Documents are never split, so a source misses its target by at most half a document.

    ``quality`` is the sampling weight within a source and defaults to the fraction of letters in the text. Rows with
    null, zero or negative quality are sampled last. Null texts have size 0, a null source forms its own group, and
    duplicate rows are counted and sampled individually. Other columns are ignored. The result depends on ``seed`` but
    not on row order or partitioning.
    """
    mixed_df = _assign_copy_counts(
        docs, F.struct("doc_id"), weights, share, max_epochs, quality, seed
    )
    mixed_df = mixed_df.withColumns(
        {"taken": F.col("copies") * F.col("size"), "source": F.col("origin.source")}
    )
    return unpack_payload(
        mixed_df, "size", "source_size", "target", "taken", "source", "copies"
    )


def mix_documents(
    docs: DataFrame,
    weights: SourceWeights,
    *,
    share: float = 1.0,
    max_epochs: float = 3.0,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row by the number of ``copies`` that :func:`plan_mix` assigns it, leaving its columns unchanged."""
    mixed_df = _assign_copy_counts(
        docs, pack_payload(), weights, share, max_epochs, quality, seed
    )
    return unpack_payload(
        mixed_df.select(
            PAYLOAD, F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        )
    )


def compute_source_targets(
    sizes_df: DataFrame, weights: SourceWeights, share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` to a DataFrame with one row per ``source`` and its ``source_size``.

    Uses water-filling: a target is the lesser of the source's cap and its weight times a common level. Sources saturate
    in order of cap per unit weight, so one scan evaluates each set of saturated sources and the maximum level is the
    solution.
    """
    sources_df = materialize(_with_weights(materialize(sizes_df), weights))
    total_words, total_weight = (
        value or 0
        for value in sources_df.agg(F.sum("source_size"), F.sum("weight")).first()
    )
    active_df = sources_df.filter("weight > 0").withColumn(
        "fills_at", F.try_divide("source_size", "weight")
    )
    saturated_totals = {
        "full_size": total(F.col("source_size")),
        "full_weight": total(F.col("weight")),
    }
    level = F.try_divide(
        share * total_words - max_epochs * F.col("full_size"),
        total_weight - F.col("full_weight"),
    )
    level = (
        scan(active_df, [], ["fills_at", "source"], **saturated_totals)
        .agg(F.max(level))
        .first()[0]
        or 0.0
    )
    target = F.least(max_epochs * F.col("source_size"), level * F.col("weight"))
    return sources_df.select(
        "source", "source_size", target.cast("double").alias("target")
    )


def _with_weights(sizes_df: DataFrame, weights: SourceWeights) -> DataFrame:
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        source_names = F.array(
            *(F.array(F.lit(name).cast("string")) for name in weights)
        )
        index = (
            F.array_position(source_names, F.array(F.col("source").cast("string"))) - 1
        )
    else:
        sizes_df = with_row_number(sizes_df, [], [F.isnull("source"), "source"], "turn")
        index = (F.col("turn") - 1) % len(values)
    return sizes_df.withColumn(
        "weight", F.coalesce(F.get(F.lit(values), index.cast("int")), F.lit(0.0))
    )


def _assign_copy_counts(
    docs: DataFrame,
    payload: Column,
    weights: SourceWeights,
    share: float,
    max_epochs: float,
    quality: Column | None,
    seed: int,
) -> DataFrame:
    """Return each row's payload with its number of ``copies``. Only keys and sizes are sorted, never the texts."""
    text_stats = make_text_udf(
        docs.sparkSession, _compute_text_stats, "size long, letter_share double"
    )("text")
    weight = F.nanvl(
        (text_stats["letter_share"] if quality is None else quality).cast("double"),
        F.lit(0.0),
    )
    sampling_key = -F.log(uniform(F.lit(seed), "doc_id")) / F.greatest(
        weight, F.lit(_MIN_QUALITY)
    )
    # The row ID breaks ties between duplicate rows. It is stable because it is materialized before use.
    rank = F.struct(
        sampling_key.alias("key"),
        text_stats["size"].alias("size"),
        F.monotonically_increasing_id().alias("row"),
    )
    keyed_df = materialize(
        docs.select(
            payload.alias(PAYLOAD),
            F.struct("source").alias("origin"),
            rank.alias("rank"),
        )
    )
    keyed_df = keyed_df.withColumn("size", F.col("rank.size"))

    sizes_df = keyed_df.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budgets_df = compute_source_targets(sizes_df, weights, share, max_epochs).select(
        F.struct("source").alias("origin"),
        "source_size",
        "target",
        epochs.alias("epochs"),
    )

    ranked_df = skew_join(
        keyed_df.select("origin", "rank", "size"),
        budgets_df,
        "origin",
        spread_by="rank",
    )
    ranked_df = RangeSlicer(
        keyed_df, ["origin"], ["rank"], get_rows_per_task(keyed_df)
    ).scan(ranked_df, before=total(F.col("size")))
    remaining_budget = F.col("target") - F.col("epochs") * F.col("source_size")
    cutoff_rank = F.max(
        F.when(F.col("before") + F.col("size") / 2 < remaining_budget, F.col("rank"))
    ).alias("last_drawn")
    cutoffs_df = materialize(ranked_df.groupBy(*budgets_df.columns).agg(cutoff_rank))
    is_sampled = F.coalesce(F.col("rank") <= F.col("last_drawn"), F.lit(False))
    copies = F.col("epochs") + is_sampled.cast("long")
    return skew_join(keyed_df, cutoffs_df, "origin", spread_by="rank").withColumn(
        "copies", copies
    )


def _compute_text_stats(texts: pa.Array) -> pa.Array:
    """Count each text's words (split on ASCII whitespace) and the fraction of word bytes that are letters or non-ASCII."""
    data, offsets = get_bytes_and_offsets(texts)
    data = np.insert(data, offsets[:-1], ord(" "))
    starts = offsets[:-1] + np.arange(len(texts))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    is_letter = ((data | 0x20) - ord("a") < 26) | (data >= 0x80)
    n_words, n_word_bytes, n_letter_bytes = (
        np.add.reduceat(mask, starts, dtype=np.int32)
        for mask in (in_word & ~np.roll(in_word, 1), in_word, is_letter)
    )
    columns = [n_words.astype(np.int64), n_letter_bytes / np.maximum(n_word_bytes, 1)]
    return pa.StructArray.from_arrays(columns, ["size", "letter_share"])
