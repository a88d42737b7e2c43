"""Packing tokenised documents into fixed windows with minimum bin slack.

Every document's ids, closed by an end id, are cut into full windows and a
remainder. Remainders wait in a buffer of the task. Each window takes the longest
waiting piece and then the multiset of waiting lengths that comes closest to the
window's capacity: a subset-sum table held as the bits of one integer finds the
best total, and going back through its steps gives how many pieces of each length
are used. Packing needs no shuffle, and a task holds only its buffer.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from paddock.llm.rows import record_batch, slices
from paddock.llm.tokens import ID_BYTES, encoder, rank_file

END_ID = 0
#: Pieces that wait before windows are filled, and those kept back to choose from later.
BUFFERED, KEPT_BACK = 4096, 1024

PIECES = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)


@dataclass(frozen=True)
class Piece:
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, at: int) -> tuple[Piece, Piece]:
        head, tail = self.ids[: at * ID_BYTES], self.ids[at * ID_BYTES :]
        return replace(self, ids=head), replace(self, ids=tail, start=self.start + at)


def best_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length come closest to ``capacity`` without passing it.

    ``counts`` says how many pieces of each length there are.
    """
    reached, everything, steps = 1, (1 << capacity + 1) - 1, []
    for length in sorted((x for x in counts if 0 < x <= capacity), reverse=True):
        left, group = min(counts[length], capacity // length), 1
        while left:  # groups of 1, 2, 4, ... pieces reach every count
            group = min(group, left)
            steps.append((length, group, reached))
            reached |= reached << length * group & everything
            left, group = left - group, group * 2
        if reached >> capacity:
            break
    total, used = reached.bit_length() - 1, defaultdict(int)
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            used[length] += group
            total -= length * group
    return dict(used)


class Packer:
    """Fills windows of ``window`` ids from the pieces added to it."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.waiting: dict[int, list[Piece]] = defaultdict(list)
        self.pieces = 0

    def hold(self, piece: Piece) -> None:
        self.waiting[len(piece)].append(piece)
        self.pieces += 1

    def take(self, length: int) -> Piece:
        piece = self.waiting[length].pop()
        self.pieces -= 1
        if not self.waiting[length]:
            del self.waiting[length]
        return piece

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list[Piece]]:
        """Take in a document; give the windows that are full."""
        whole = Piece(doc_id, 0, ids, len(ids) // ID_BYTES)
        while len(whole) >= self.window:
            full, whole = whole.cut(self.window)
            yield [full]
        if len(whole):
            self.hold(whole)
        if self.pieces >= BUFFERED:
            yield from self.fill(KEPT_BACK)

    def fill(self, keep: int = 0) -> Iterator[list[Piece]]:
        """Fill windows until ``keep`` pieces wait; a gap takes part of one more piece."""
        while self.pieces > keep:
            sequence = [self.take(max(self.waiting))]
            gap = self.window - len(sequence[0])
            for length, n in best_fill({k: len(v) for k, v in self.waiting.items()}, gap).items():
                sequence += [self.take(length) for _ in range(n)]
                gap -= length * n
            if gap and self.pieces:
                head, tail = self.take(max(self.waiting)).cut(gap)
                self.hold(tail)
                sequence.append(head)
                gap = 0
            if gap:
                yield from self.powers_of_two(sequence)
            else:
                yield sequence

    @staticmethod
    def powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
        """The last ids of a task as ever shorter sequences that need no padding."""
        left = sum(map(len, pieces))
        pieces = pieces[::-1]
        while left:
            gap = size = 1 << left.bit_length() - 1
            sequence = []
            while gap:
                piece = pieces.pop()
                if len(piece) > gap:
                    piece, tail = piece.cut(gap)
                    pieces.append(tail)
                sequence.append(piece)
                gap -= len(piece)
            yield sequence
            left -= size


def pack(docs: DataFrame, window: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """Pieces of the documents' ids and their places in sequences of at most ``window``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A row of the
    result is one piece: ``start`` ids of its document come before it, ``ids`` holds
    its ids as little-endian unsigned 32-bit numbers, ``doc_tokens`` counts the
    document's ids with the end id, and the piece lies at ``offset`` in
    ``sequence_id``. Sequences are full, but for the last few of each task, whose
    lengths are powers of two. A null or empty text is the end id alone; rows that
    repeat a document are packed each on its own.
    """
    path = vocabulary or rank_file()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, packer = encoder(path).ids, Packer(window)
        end = END_ID.to_bytes(ID_BYTES, "little")
        number = TaskContext.get().partitionId() << 33

        def placed(sequences: Iterator[list[Piece]]) -> list[tuple]:
            nonlocal number
            rows = []
            for sequence in sequences:
                offset = 0
                for piece in sequence:
                    rows.append((piece.doc_id, piece.start, len(piece), piece.ids, piece.doc_tokens, number, offset))
                    offset += len(piece)
                number += 1
            return rows

        for doc_ids, texts in slices(batches):
            rows = []
            for doc_id, text in zip(doc_ids, texts, strict=True):
                rows += placed(packer.add(doc_id, ids_of(text or "") + end))
            yield record_batch(rows, PIECES)
        yield record_batch(placed(packer.fill()), PIECES)

    return docs.select("doc_id", "text").mapInArrow(task, from_arrow_schema(PIECES))
