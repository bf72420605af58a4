"""Byte-level BPE encoding and decoding with a given vocabulary, in one pass without a shuffle.

Token ids are stored in the format training data loaders expect: a binary column of little-endian unsigned
32-bit integers. Use ``unpack_token_ids`` to convert them to an array column.
"""

import base64
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from lendwatch.llm.batches import replace_column, sanitize_utf8
from lendwatch.llm.rank_queue import Merges, merge_pieces
from lendwatch.llm.unicode_version import restrict_to_unicode_16

# Standard byte-level BPE pre-tokenization pattern: contractions, letters, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_BYTES = 4
MAX_VOCABULARY_BYTES = 64 << 20

# Use larger slices than the default, as the merge queue's per-rank overhead is incurred once per slice.
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer defined by a vocabulary and a pre-tokenization pattern. A token's merge rank is also its id.

    Like the published patterns, ``pattern`` must match every character and never join a space to a preceding
    visible character.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        if sum(map(len, self.ranks)) > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"A vocabulary of more than {MAX_VOCABULARY_BYTES} bytes is too large to broadcast."
            )

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a file with one base64 token and its rank per line. Only the driver needs access to the file."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids. Special token strings are treated as ordinary text.

        Each distinct space-delimited segment is pre-tokenized once, and each distinct piece is merged once.
        """
        data, offsets = _to_byte_buffers(texts)
        is_boundary = _find_safe_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = _to_binary_array(data, boundaries).dictionary_encode()
        pieces, segment_offsets = self._cut_into_pieces(segments.dictionary)
        encoded_segments = _concat_runs(
            self._encode_pieces(pieces.dictionary).take(pieces.indices), segment_offsets
        )
        return _concat_runs(
            encoded_segments.take(segments.indices), boundaries.searchsorted(offsets)
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each row of packed ids to bytes, or null if the row is truncated or contains an unknown id."""
        is_complete = pc.binary_length(packed).to_numpy() % ID_BYTES == 0
        data, offsets = _to_byte_buffers(
            packed if is_complete.all() else pc.if_else(is_complete, packed, b"")
        )
        tokens = self._tokens.take(np.minimum(data.view("<u4"), len(self._tokens) - 1))
        row_offsets = offsets // ID_BYTES
        unknown_indices = pc.indices_nonzero(tokens.is_null()).to_numpy()
        return pc.if_else(
            is_complete & (np.diff(unknown_indices.searchsorted(row_offsets)) == 0),
            _concat_runs(tokens, row_offsets),
            None,
        )

    def __reduce__(self) -> tuple:
        """Exclude the cached lookup tables when pickling."""
        return Tokenizer, (self.ranks, self.pattern)

    def _cut_into_pieces(
        self, stretches: pa.Array
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Pre-tokenize text segments, returning all pieces and the index of each segment's first piece.

        Adjacent segments separated by a safe boundary are matched in a single regex call.
        """
        data, offsets = _to_byte_buffers(stretches)
        chunks = restrict_to_unicode_16(
            _to_binary_array(data, offsets[~_find_safe_boundaries(data)[offsets]]).view(
                pa.string()
            )
        ).to_pylist()
        findall = regex.compile(self.pattern).findall
        pieces = pa.array(
            [piece for chunk in chunks for piece in findall(chunk, concurrent=False)],
            pa.binary(),
        )
        matched, piece_offsets = _to_byte_buffers(pieces)
        if len(matched) != len(data):
            raise ValueError("The split pattern must match every character.")
        return _to_binary_array(
            data, piece_offsets
        ).dictionary_encode(), piece_offsets.searchsorted(offsets)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces as packed ids. An exact vocabulary match takes precedence over BPE merging."""
        ranks = pc.index_in(pieces, self._tokens)
        exact_match_ids = _pack_token_ids(
            ranks.fill_null(0).to_numpy(), np.arange(len(pieces) + 1)
        )
        merged_ids = _pack_token_ids(
            *merge_pieces(
                *_to_byte_buffers(pieces.filter(ranks.is_null())), self._merges
            )
        )
        return pc.replace_with_mask(exact_match_ids, ranks.is_null(), merged_ids)

    @cached_property
    def _merges(self) -> Merges:
        return Merges(self.ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token lookup table indexed by id, with nulls for unused ids and a trailing null sentinel."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.binary()
        )


def encode_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    round_trip: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document without truncation, returning its id, packed ``token_ids`` and ``n_tokens``.

    If ``round_trip`` is set, the ids are also decoded into the binary column ``decoded`` in the same pass.
    Null and empty texts have no tokens. Rows are encoded independently, so duplicate rows and null ids are
    preserved. Empty input produces an empty result.
    Other columns are ignored, regardless of their names.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = broadcast_tokenizer.value.encode(texts)
        return [ids, broadcast_tokenizer.value.decode(ids)] if round_trip else [ids]

    texts_df = docs.select(
        col(id_col).alias("id"), sanitize_utf8(text_col).alias("text")
    )
    result_schema = (
        "token_ids binary, decoded binary" if round_trip else "token_ids binary"
    )
    encoded_df = replace_column(
        texts_df, "text", encode_batch, result_schema, _SLICE_BYTES
    )
    n_tokens = (length("token_ids") / ID_BYTES).cast("bigint")
    return encoded_df.withColumn("n_tokens", n_tokens).withColumnRenamed("id", id_col)


def decode_documents(
    encoded_df: DataFrame,
    tokenizer: Tokenizer,
    *,
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Decode each row's packed token ids, returning the document id and the binary column ``decoded``.

    Null input is treated as an empty token sequence. Rows with an out-of-vocabulary id decode to null.
    """
    broadcast_tokenizer = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)
    ids_df = encoded_df.select(
        col(id_col).alias("id"), coalesce(ids_col, lit(b"")).alias("ids")
    )
    decoded_df = replace_column(
        ids_df,
        "ids",
        lambda packed: [broadcast_tokenizer.value.decode(packed)],
        "decoded binary",
    )
    return decoded_df.withColumnRenamed("id", id_col)


def unpack_token_ids(packed: Column) -> Column:
    """Convert packed token ids to an array of integers."""
    big_endian = regexp_replace(F.hex(packed), "(..)(..)(..)(..)", "$4$3$2$1")
    return transform(
        regexp_extract_all(big_endian, lit(".{8}"), 0),
        lambda hex_id: conv(hex_id, 16, 10).cast("int"),
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where a space follows a visible ASCII character. No piece spans these boundaries."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1].view(np.int8) > ord(" "))
    return is_boundary


def _to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and zero-based value offsets of a string or binary array."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return _to_binary_array(ids.astype("<u4").view(np.uint8), offsets * ID_BYTES)


def _concat_runs(values: pa.Array, run_offsets: np.ndarray | pa.Array) -> pa.Array:
    """Concatenate the values between consecutive ``run_offsets`` without copying the data."""
    data, offsets = _to_byte_buffers(values)
    return _to_binary_array(data, offsets[np.asarray(run_offsets)])
