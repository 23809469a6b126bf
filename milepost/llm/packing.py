"""Pack documents into training sequences using online sum-of-squares bin packing.

A histogram counts the open sequences at each fill level. Each document is placed so as to minimise
the sum of the squared counts (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing",
2006). This keeps gaps of all sizes available, so later documents often fit one exactly.

Each task tokenises and packs its own partition, so no shuffle is needed and a retried task replaces
only its own sequences.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.llm.batches import SLICE_BYTES, split_batches
from milepost.llm.bpe.codec import ID_TYPE, Tokenizer
from milepost.llm.texts import sanitise_text

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing parameters.

    ``end_id`` is appended to every document. When the input ends, or a task holds ``max_open`` open
    sequences, the emptiest are split to fill the gaps in the others. Gaps of up to ``max_padding``
    tokens do not justify a split and are left unfilled.
    """

    end_id: int
    length: int = 2048
    max_padding: int = 16
    max_open: int = 8192

    def __post_init__(self) -> None:
        if (
            min(self.length, self.max_open) < 1
            or min(self.end_id, self.max_padding) < 0
        ):
            raise ValueError(f"sizes must be positive and ids not negative: {self}")


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def split(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first ``length`` token ids and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


class OpenSequences:
    """A task's partially filled sequences, indexed by fill level."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.count = 0
        self.levels = np.zeros(length + 1, np.int32)
        self._at_level: list[list[list[Piece]]] = [[] for _ in range(length)]

    def best_level(self, size: int) -> int:
        """Return the best fill level for a piece (highest on ties), or 0 for a new sequence."""
        source_counts = self.levels[: self.length - size + 1]
        cost_deltas = 2 * (self.levels[size:] - source_counts + 1)
        # Empty and full sequences are not counted, so leaving or entering those levels has no cost.
        cost_deltas[0] -= 1
        cost_deltas[-1] -= 1
        cost_deltas[1:][source_counts[1:] == 0] = np.iinfo(cost_deltas.dtype).max
        return len(cost_deltas) - 1 - int(cost_deltas[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece at its best fill level, and return the sequence if it is now full."""
        level = self.best_level(len(piece.ids))
        sequence = self._take(level) if level else []
        sequence.append(piece)
        level += len(piece.ids)
        if level == self.length:
            return sequence
        self._at_level[level].append(sequence)
        self.levels[level] += 1
        self.count += 1
        return None

    def close(self, max_padding: int) -> Iterator[list[Piece]]:
        """Flush all sequences, fullest first, filling their gaps with pieces from the emptiest."""
        fill_levels = np.repeat(np.arange(self.length + 1), self.levels).tolist()
        pending = deque(
            (self.length - level, self._take(level)) for level in fill_levels
        )
        filler_pieces: list[Piece] = []
        while pending:
            gap, sequence = pending.pop()
            while gap > max_padding and (filler_pieces or pending):
                filler_pieces = filler_pieces or pending.popleft()[1]
                head, remainder = filler_pieces.pop().split(gap)
                sequence.append(head)
                gap -= len(head.ids)
                if len(remainder.ids):
                    filler_pieces.append(remainder)
            yield sequence
        if filler_pieces:
            yield filler_pieces

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        self.count -= 1
        return self._at_level[level].pop()


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, config: PackingConfig
) -> DataFrame:
    """Tokenise the ``text`` of each ``doc_id`` and pack all its token ids into sequences.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, ``sequence_id``, the ``offset`` in that sequence, and the ``ids`` as
    little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive, and depend
    on the input partitioning.

    Null or empty text yields only ``end_id``. Long texts are first split into full sequences. Every
    row is packed, including duplicates and rows with a null id. Other columns are ignored, and
    empty input produces empty output.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = fill_sequences(_tokenise(batches, tokenizer, config.end_id), config)
        indexed_sequences = enumerate(
            sequences, start=TaskContext.get().partitionId() << 32
        )
        sequences_per_batch = max(1, SLICE_BYTES // (config.length * ID_TYPE.itemsize))
        while rows := [
            row
            for entry in islice(indexed_sequences, sequences_per_batch)
            for row in _sequence_to_rows(*entry)
        ]:
            yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)

    texts = docs.select(
        col("doc_id").cast("bigint"), sanitise_text("text").alias("text")
    )
    return texts.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, config: PackingConfig, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into rows of ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``ids``.

    Token ids are padded to the full sequence length, unless the token count is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    pad_bytes = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded_ids = call_function(
        "rpad", ids, lit(config.length * ID_TYPE.itemsize), pad_bytes
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
    )


def fill_sequences(
    documents: Iterable[Piece], config: PackingConfig
) -> Iterator[list[Piece]]:
    """Pack documents in input order, yielding each sequence as soon as it is complete."""
    open_sequences = OpenSequences(config.length)
    for piece in documents:
        while len(piece.ids) > config.length:
            head, piece = piece.split(config.length)
            yield [head]
        # Copy the ids so that a buffered piece does not keep its whole batch in memory.
        if sequence := open_sequences.place(piece._replace(ids=piece.ids.copy())):
            yield sequence
        if open_sequences.count >= config.max_open:
            yield from open_sequences.close(config.max_padding)
    yield from open_sequences.close(config.max_padding)


def _tokenise(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, end_id: int
) -> Iterator[Piece]:
    for batch in split_batches(batches):
        encoded = tokenizer.encode_batch(batch["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy().astype(ID_TYPE), offsets[1:], end_id)
        bounds = pairwise((offsets + np.arange(len(offsets))).tolist())
        for doc_id, (start, end) in zip(batch["doc_id"].to_pylist(), bounds):
            yield Piece(doc_id, 0, end - start, ids[start:end])


def _sequence_to_rows(sequence_id: int, sequence: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for doc_id, start, doc_tokens, ids in sequence:
        yield doc_id, start, len(ids), doc_tokens, sequence_id, offset, ids.tobytes()
        offset += len(ids)
