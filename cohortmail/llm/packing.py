"""Pack documents into training sequences with sum-of-squares bin packing.

The algorithm (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares algorithm for
bin packing", 2006) keeps the open sequences evenly distributed across fill levels, so that a later
document is likely to fit a remaining gap exactly.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmail.llm.arrays import lengths_to_offsets, pack_bytes, unpack_lists
from cohortmail.llm.documents import select_texts
from cohortmail.llm.frames import Columns, map_partitions
from cohortmail.llm.id_cache import BATCH_BYTES
from cohortmail.llm.tokenizing import TextTokenizer

ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
_PIECES_PER_BATCH = 512


class SumOfSquaresPacker:
    """Track open sequences by fill level. `place` and `add_at` both return (sequence, offset)."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.at_level = np.zeros(capacity + 1, np.int64)
        self.free = 0
        self._sequences = defaultdict(list)
        self._n_opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place `length` tokens to minimise the sum of squared open-sequence counts per level.

        Ties go to the highest fill level. Level 0 opens a new sequence; empty and full sequences
        are excluded from the sum.
        """
        levels = np.append(
            np.flatnonzero(self.at_level[: self.capacity - length + 1])[::-1], 0
        )
        removal_delta = np.where(levels > 0, 1 - 2 * self.at_level[levels], 0)
        new_levels = levels + length
        insertion_delta = np.where(
            new_levels < self.capacity, 1 + 2 * self.at_level[new_levels], 0
        )
        return self.add_at(
            int(levels[np.argmin(removal_delta + insertion_delta)]), length
        )

    def lowest_level(self) -> int:
        """Return the lowest fill level of any open sequence, or 0 if none is open."""
        return int(np.argmax(self.at_level > 0))

    def add_at(self, level: int, length: int) -> tuple[int, int]:
        if level:
            sequence = self._sequences[level].pop()
            self.at_level[level] -= 1
        else:
            sequence = self._n_opened
            self._n_opened += 1
            self.free += self.capacity
        if level + length < self.capacity:
            self._sequences[level + length].append(sequence)
            self.at_level[level + length] += 1
        self.free -= length
        return sequence, level


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


def pack_stream(
    documents: Iterable[Piece], capacity: int, fill_gaps: bool
) -> Iterator[tuple[Piece, int, int]]:
    """Pack a stream of documents, yielding each piece with its sequence and offset.

    Documents are split only into full sequences and a remainder. With `fill_gaps`, enough tokens
    are buffered to cover the open gaps, and the final buffered pieces are split to fill them.
    """
    packer = SumOfSquaresPacker(capacity)
    pending = deque()
    n_pending_tokens = 0
    for remainder in documents:
        n_pending_tokens += len(remainder.ids)
        while len(remainder.ids):
            piece, remainder = remainder.cut(capacity)
            pending.append(piece)
        while pending and (not fill_gaps or n_pending_tokens >= packer.free + capacity):
            piece = pending.popleft()
            n_pending_tokens -= len(piece.ids)
            yield piece, *packer.place(len(piece.ids))
    for remainder in pending:
        while len(remainder.ids):
            level = packer.lowest_level()
            piece, remainder = remainder.cut(capacity - level)
            yield piece, *packer.add_at(level, len(piece.ids))


def pack_documents(
    docs: DataFrame,
    tokenizer: TextTokenizer,
    end_id: int,
    capacity: int = 4096,
    fill_gaps: bool = True,
) -> DataFrame:
    """Tokenise the documents, append `end_id` to each, and pack them into sequences.

    Returns one row per piece: `doc_id`, its `start` and `length` within the document's
    `doc_tokens`, its `sequence_id` and `offset` in that sequence, and its `ids` as ID_TYPE. Each
    partition is packed in one pass without a shuffle, in `doc_id` order, so task retries are
    deterministic. With `fill_gaps`, only one sequence per partition needs padding; without it,
    documents that fit in a sequence are never split.

    A null or empty text encodes to just `end_id`, and a long text spans as many sequences as
    needed. Every row is packed, including duplicates and rows with a null id. Other columns are
    ignored, and an empty input produces no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            ids, offsets = unpack_lists(tokenizer.encode(batch["text"]))
            terminated_ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE)
            ids_per_doc = np.split(
                terminated_ids, (offsets + np.arange(len(offsets)))[1:-1]
            )
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), ids_per_doc, strict=True
            ):
                yield Piece(doc_id, len(token_ids), 0, token_ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        base_sequence_id = TaskContext.get().partitionId() << 32
        placements = pack_stream(encode_batches(batches), capacity, fill_gaps)
        for rows in batched(placements, _PIECES_PER_BATCH):
            pieces, sequences, offsets = zip(*rows, strict=True)
            doc_ids, doc_tokens, starts, ids = zip(*pieces, strict=True)
            lengths = np.array([len(token_ids) for token_ids in ids])
            packed = pack_bytes(np.concatenate(ids), lengths_to_offsets(lengths))
            sequence_ids = base_sequence_id + np.array(sequences)
            yield doc_ids, starts, lengths, doc_tokens, sequence_ids, offsets, packed

    sorted_docs = select_texts(docs).sortWithinPartitions("doc_id", "text")
    return map_partitions(sorted_docs, pack_partition, _PIECE_SCHEMA, BATCH_BYTES)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per `sequence_id` with its `n_tokens`, piece `offsets` and padded `ids`.

    A sequence is padded to `capacity` unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    n_bytes = (padded_length * ID_TYPE.itemsize).cast("int")
    padded = F.rpad(concatenated, n_bytes, F.lit(np.array(pad_id, ID_TYPE).tobytes()))
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", "n_tokens", offsets, padded.alias("ids"))
