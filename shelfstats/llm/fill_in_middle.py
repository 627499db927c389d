"""The fill-in-the-middle (FIM) transformation, which moves a random span of a document to its end.

See Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022). Texts are split at unit
boundaries, where a unit is a word with its leading ASCII whitespace, or the text's trailing whitespace. A skip list
maps the two sampled ranks to code point offsets (see ``skip_list``), and built-in Spark functions rearrange the text.
"""

import re
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.llm.payload import unpack_payload, pack_payload
from shelfstats.llm.skip_list import SkipList
from shelfstats.llm.tasks import (
    CHUNK_BYTES,
    split_into_blocks,
    chunks,
    get_bytes_and_offsets,
    ship_library,
)
from shelfstats.sources.sizes import repartition_if_small

SEED = 42
FIM_PERCENT = 50
SPM_PERCENT = 80

_SPLIT_FIELDS = ("n", "prefix_chars", "middle_chars")
_UNIT_BOUNDARY_PATTERN = re.compile(rb"(?<=\S)\s")


class Sentinels(NamedTuple):
    """The sentinel tokens that precede the three segments of a transformed text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def require_unambiguous(self) -> None:
        """Raise if a sentinel is contained in another, or could match across a sentinel and its adjacent text."""
        for (i, left), (j, right) in product(enumerate(self), repeat=2):
            if (i != j and left in right) or any(
                right.startswith(left[start:]) for start in range(1, len(left))
            ):
                raise ValueError(f"The sentinels {left!r} and {right!r} overlap")


def fill_in_middle(
    docs: DataFrame,
    fim_percent: int = FIM_PERCENT,
    spm_percent: int = SPM_PERCENT,
    seed: int = SEED,
    sentinels: Sentinels = Sentinels(),
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the training ``output`` to each document (``doc_id``, ``text``), without a shuffle.

    ``fim_percent`` of the documents are transformed. ``spm_percent`` of those get the ``form`` ``spm`` (suffix, prefix,
    middle) and the others ``psm``. The rest stay ``plain``, as do empty texts and those that contain a sentinel.
    ``n`` is the unit count. ``prefix_chars`` and ``middle_chars`` are lengths in code points, or null for plain texts.

    All randomness comes from the SHA-256 of the seed and ``doc_id``, so duplicate rows and task retries give the same
    result. A null text or id is treated as an empty string. Existing columns with the added names are replaced.
    Each task needs about 20 times ``block_bytes`` of memory on top of the texts; longer texts are indexed in blocks.
    """
    if block_bytes < 1:
        raise ValueError(f"block_bytes must be at least 1, not {block_bytes}")
    sentinels.require_unambiguous()

    def find_splits(
        texts: pa.Array, first_draw: pa.Array, second_draw: pa.Array
    ) -> pa.Array:
        return _find_split_points(
            texts,
            np.stack([first_draw.to_numpy(), second_draw.to_numpy()]),
            block_bytes,
        )

    ship_library(docs.sparkSession)
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    ).alias("digest")
    df = repartition_if_small(docs).select(
        pack_payload(), digest, F.coalesce("text", F.lit("")).alias("text")
    )
    first_split_draw, second_split_draw, fim_draw, spm_draw = (
        F.conv(F.substring("digest", start, 8), 16, 10).cast("long")
        for start in (1, 9, 17, 25)
    )

    text = F.col("text")
    is_fim = F.col("form") != "plain"
    is_plain = F.greatest(
        text == "", fim_draw % 100 >= fim_percent, *map(text.contains, sentinels)
    )
    form = (
        F.when(is_plain, "plain")
        .when(spm_draw % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    splits = F.arrow_udf(
        find_splits, ", ".join(f"{name} long" for name in _SPLIT_FIELDS)
    )(text, first_split_draw, second_split_draw)
    df = df.withColumns({"form": form, "cuts": splits}).select("*", "cuts.n")
    df = df.withColumns(
        {name: F.when(is_fim, F.col("cuts")[name]) for name in _SPLIT_FIELDS[1:]}
    )
    return unpack_payload(
        df.withColumn("output", _format_fim_text(text, sentinels)),
        "n",
        "form",
        *_SPLIT_FIELDS[1:],
        "output",
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` columns of :func:`fill_in_middle`."""

    def extract_between(start_token: str, end_token: str) -> Column:
        return F.substring_index(
            F.substring_index(output, end_token, 1), start_token, -1
        )

    prefix_token, suffix_token, middle_token = sentinels
    middle = F.substring_index(output, middle_token, -1)
    return (
        F.when(
            form == "psm",
            F.concat(
                extract_between(prefix_token, suffix_token),
                middle,
                extract_between(suffix_token, middle_token),
            ),
        )
        .when(
            form == "spm",
            F.concat(
                extract_between(prefix_token, middle_token),
                middle,
                extract_between(suffix_token, prefix_token),
            ),
        )
        .otherwise(output)
    )


def _format_fim_text(text: Column, sentinels: Sentinels) -> Column:
    prefix_chars = F.col("prefix_chars")
    middle_chars = F.col("middle_chars")
    prefix = F.lit(sentinels.prefix), F.left(text, prefix_chars)
    middle = F.lit(sentinels.middle), F.substr(text, prefix_chars + 1, middle_chars)
    suffix = F.lit(sentinels.suffix), F.substr(text, prefix_chars + middle_chars + 1)
    return (
        F.when(F.col("form") == "psm", F.concat(*prefix, *suffix, *middle))
        .when(F.col("form") == "spm", F.concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )


def _find_split_points(
    texts: pa.Array, draws: np.ndarray, block_bytes: int
) -> pa.Array:
    sizes = pc.binary_length(texts).to_numpy()
    splits = []
    for chunk in chunks(sizes, block_bytes):
        if sizes[chunk.start] > block_bytes:
            splits.append(
                _find_splits_in_blocks(
                    split_into_blocks(
                        texts[chunk], _UNIT_BOUNDARY_PATTERN, block_bytes
                    ),
                    draws[:, chunk.start],
                )
            )
        else:
            splits.append(_find_splits_in_chunk(texts[chunk], draws[:, chunk]))
    return pa.concat_arrays(splits)


def _find_splits_in_chunk(texts: pa.Array, draws: np.ndarray) -> pa.Array:
    """Find split points using one skip list for all the texts, looking up each text's start along with its splits."""
    widths, bounds = _compute_unit_widths(texts)
    start_ranks = bounds[:-1]
    n_units = np.diff(bounds)
    ranks = np.vstack(
        [start_ranks, start_ranks + np.sort(draws % (n_units + 1), axis=0)]
    )
    char_offsets = SkipList.of(widths).points_before(ranks.ravel()).reshape(ranks.shape)
    return pa.StructArray.from_arrays(
        [n_units, *np.diff(char_offsets, axis=0)], _SPLIT_FIELDS
    )


def _find_splits_in_blocks(blocks: list[pa.Array], draws: np.ndarray) -> pa.Array:
    """Find a long text's split points using a skip list over blocks, indexing units only in blocks with a split."""
    n_units, n_chars = np.array(
        [(len(widths), widths.sum()) for widths, _ in map(_compute_unit_widths, blocks)]
    ).T
    ranks = np.sort(draws % (n_units.sum() + 1))
    block_ids, units_before, char_offsets = SkipList.of(n_chars, units=n_units).descend(
        ranks
    )
    for block_id in np.unique(block_ids[units_before < ranks]):
        widths, in_block = (
            _compute_unit_widths(blocks[block_id])[0],
            block_ids == block_id,
        )
        char_offsets[in_block] += SkipList.of(widths).points_before(
            (ranks - units_before)[in_block]
        )
    return pa.StructArray.from_arrays(
        [n_units.sum(keepdims=True), char_offsets[:1], np.diff(char_offsets)],
        _SPLIT_FIELDS,
    )


def _compute_unit_widths(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the width of each unit in code points, and the offsets that delimit each text's units."""
    data, offsets = get_bytes_and_offsets(texts)
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_unit_start = np.zeros(len(data) + 1, bool)
    is_unit_start[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
    is_unit_start[offsets] = True
    starts = np.flatnonzero(is_unit_start)
    continuation_units = (
        np.searchsorted(starts, np.flatnonzero(data & 0xC0 == 0x80), "right") - 1
    )
    return np.diff(starts) - np.bincount(
        continuation_units, minlength=len(starts) - 1
    ), np.searchsorted(starts, offsets)
