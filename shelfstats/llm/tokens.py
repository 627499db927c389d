"""Tokenize documents and split long ones into pieces that fit the maximum sequence length."""

import hashlib
import json
import os
import posixpath
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfstats.llm.tasks import (
    CHUNK_BYTES,
    to_binary_array,
    sizes_to_offsets,
    chunks,
    get_bytes_and_offsets,
    concat_ranges,
    ship_library,
)
from shelfstats.sources import files
from shelfstats.sources.sizes import repartition_if_small

SEQUENCE_LENGTH = 1_024
EOS_TOKEN_ID = 2
TOKEN_ID_DTYPE = np.dtype("<u4")

_DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_REMEMBERED_FRAGMENTS = 340_000
_REMEMBERED_BYTES = 32

_encoder_cache: dict[bytes, "Encoder"] = {}


class Encoder:
    """Caching wrapper that produces the same token ids as a ``tokenizers`` tokenizer.

    No special tokens are added, and special token strings in the input are encoded as ordinary text.

    A plain byte-level tokenizer never merges across word boundaries, so texts are split at those boundaries and each
    distinct fragment is encoded once and cached. Any other tokenizer receives whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_at_words = _is_plain_byte_level(json.loads(tokenizer_json))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._cuts_at_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        # Don't split before a trailing space based on the first word of the next text.
        is_boundary[offsets[1:][np.diff(offsets) > 1] - 1] = False
        boundaries = np.flatnonzero(is_boundary)
        fragments = to_binary_array(data, boundaries).dictionary_encode()
        distinct = fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, id_offsets = get_bytes_and_offsets(
            pa.array(self._ids_of(distinct), pa.large_binary()).take(fragments.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, fragments: list[bytes]) -> list[bytes]:
        fragment_ids = list(map(self._known.get, fragments))
        cache_misses = [index for index, ids in enumerate(fragment_ids) if ids is None]
        texts = [fragments[index].decode(errors="replace") for index in cache_misses]
        encoded = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        packed = to_binary_array(
            np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE),
            sizes_to_offsets(list(map(len, encoded))),
        )
        for index, ids in zip(cache_misses, packed.to_numpy(zero_copy_only=False)):
            fragment_ids[index] = ids
            if (
                len(self._known) < _REMEMBERED_FRAGMENTS
                and len(fragments[index]) <= _REMEMBERED_BYTES
            ):
                self._known[fragments[index]] = ids
        return fragment_ids


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize into one row per piece: ``doc_id``, 0-based ``piece``, ``start`` and ``length`` in tokens, and ``ids``.

    ``ids`` holds little-endian uint32 values. ``eos_id`` is appended to every document, so a null or empty text yields
    one token. Only documents longer than ``max_length`` are split: the first piece takes the remainder and the rest are
    full length. Every row is treated as a document, even with a null or duplicate id. Other columns are ignored.
    ``tokenizer_path`` is a ``tokenizers`` JSON file and defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    spark = docs.sparkSession
    ship_library(spark)
    path = tokenizer_path or posixpath.join(
        os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER
    )
    tokenizer_json = files.read_text(
        spark, f"file://{os.path.abspath(path)}" if os.path.exists(path) else path
    )
    digest = hashlib.sha256(tokenizer_json.encode()).digest()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _get_cached_encoder(digest, tokenizer_json)
        for batch in batches:
            for chunk in chunks(
                pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
            ):
                ids, offsets = encoder.encode(batch["text"][chunk])
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _split_into_pieces(
                    batch["doc_id"][chunk],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_length,
                )

    texts = repartition_if_small(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        tokenize_partition,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def _get_cached_encoder(digest: bytes, tokenizer_json: str) -> Encoder:
    """Return the encoder for a tokenizer. Each Python worker reuses its latest encoder and its cache across tasks."""
    if digest not in _encoder_cache:
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoder_cache.clear()
        _encoder_cache[digest] = Encoder(tokenizer_json)
    return _encoder_cache[digest]


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, sizes: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-sizes // max_length)
    doc_index = np.repeat(np.arange(len(sizes)), n_pieces)
    piece_index = concat_ranges(0, n_pieces)
    end = sizes[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * max_length
    start = np.maximum(end - max_length, 0)
    packed_ids = to_binary_array(token_ids, sizes_to_offsets(end - start)).cast(
        pa.binary()
    )
    columns = [
        doc_ids.take(doc_index),
        piece_index.astype(np.int32),
        start,
        end - start,
        packed_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where the byte-level pre-tokenizer splits regardless of context."""
    padded = np.concatenate([np.zeros(2, np.uint8), data, np.zeros(2, np.uint8)])
    prev_byte = padded[1:-2]
    curr_byte = padded[2:-1]
    next_byte = padded[3:]
    is_visible = (padded > 0x20) & (padded < 0x7F)
    # Non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
    starts_word = is_visible[3:] | (
        (next_byte > 0xC2) & ((next_byte < 0xE1) | (next_byte > 0xE3))
    )
    return (
        ((curr_byte == ord(" ")) & starts_word)
        | (is_visible[1:-2] & (curr_byte == ord("\n")))
        | (is_visible[:-3] & (prev_byte == ord("\n")) & is_visible[2:-1])
        | (
            ((prev_byte | 0x20) - ord("a") < 26)
            & ((curr_byte == ord(",")) | (curr_byte == ord(".")))
        )
    )
