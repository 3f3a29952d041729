"""Byte-level BPE encoding and decoding, using a token rank file as the vocabulary."""

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmail.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    unpack_bytes,
    unpack_lists,
)
from cohortmail.llm.documents import text_bytes
from cohortmail.llm.frames import Columns, with_computed_columns
from cohortmail.llm.id_cache import BATCH_BYTES, IdCache
from cohortmail.llm.merge_trees import NO_TOKEN, MergeTable, merge_pieces

# Pre-tokenisation pattern of GPT-2 style vocabularies: splits text into pieces before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can start a Unicode whitespace character in UTF-8.
_MAY_START_WHITESPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))


class BytePairCodec:
    """A BPE tokeniser that uses ranks as token ids. Every single byte must be in the vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.n_ids = max(tokens_by_rank) + 1
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(self.n_ids)), pa.large_binary()
        )
        self._merges = MergeTable(ranks)
        self._cache = IdCache()

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairCodec":
        """Load a file with a Base64 token and its rank on each line. Executors do not need it."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids.

        A space followed by non-whitespace always starts a new piece. Texts are first split at
        these boundaries, so the regex and the merges only run on parts that are not yet cached.
        """
        data, offsets = unpack_bytes(texts)
        boundaries = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        boundaries[spaces[~_MAY_START_WHITESPACE[data[spaces + 1]]]] = True
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        parts = pack_bytes(data, boundaries)
        return self._cache.encode(
            parts, np.searchsorted(boundaries, offsets), self._encode_parts
        )

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        split, pieces, part_offsets = regex.compile(SPLIT_PATTERN).findall, [], [0]
        for part in parts.to_numpy(zero_copy_only=False):
            pieces += split(part.decode("utf-8", "surrogateescape"))
            part_offsets.append(len(pieces))
        pieces = [piece.encode("utf-8", "surrogateescape") for piece in pieces]
        dict_encoded = pa.array(pieces, pa.large_binary()).dictionary_encode()
        vocab_ids = (
            pc.index_in(dict_encoded.dictionary, self.tokens)
            .fill_null(NO_TOKEN)
            .to_numpy()
        )
        merged = pack_lists(
            *merge_pieces(
                self._merges, *unpack_bytes(dict_encoded.dictionary), vocab_ids
            )
        )
        ids, offsets = unpack_lists(merged.take(dict_encoded.indices))
        return pack_lists(ids, offsets[part_offsets])


def decode_token_ids(tokens: pa.Array, id_lists: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes. Null lists and null ids decode as empty."""
    data, token_offsets = unpack_bytes(tokens.take(id_lists.flatten()))
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    return pack_bytes(data, token_offsets[lengths_to_offsets(lengths)])


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenise each document's full `text` into a `token_ids` column, without a shuffle.

    No special tokens are used, and ties between equal-rank pairs merge leftmost first. Null or
    empty text yields an empty list. Rows are encoded independently, regardless of length or other
    columns, so duplicates are preserved and empty input gives empty output. An existing
    `token_ids` column is replaced.
    """

    def encode(batch: pa.RecordBatch) -> Columns:
        return [codec.encode(batch["text"])]

    return with_computed_columns(
        docs, {"text": text_bytes()}, encode, "token_ids array<int>", BATCH_BYTES
    )


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column.

    The result is valid UTF-8 if the ids encode a complete text. Null lists and null ids decode as
    empty, and an out-of-range id raises an error. An existing `decoded` column is replaced.
    """
    tokens = codec.tokens

    def decode(batch: pa.RecordBatch) -> Columns:
        return [decode_token_ids(tokens, batch["token_ids"])]

    return with_computed_columns(
        encoded, {"token_ids": F.col("token_ids")}, decode, "decoded binary"
    )
