"""Packing documents into training sequences of a fixed length, leaving as little room as possible.

Texts become token ids with an end id after each; only a document longer than a sequence is cut.
Pieces are dealt out evenly at random, and each task packs its share best fit decreasing: the
longest piece first, always into the open sequence with the least room that still holds it. Open
sequences are kept by their room in a segment tree, so finding one takes logarithmic time and a
task holds only the rooms, never the pieces. Every task packs tens of thousands of pieces, so the
room left over by dealing them out is a sequence or so per task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.tokens import read_tokenizer, word_ids, word_tokenizer_path
from staylens.sources.storage import new_folder, read_written, write_table

SEQUENCE_LENGTH = 4096
END_ID = 1
PIECES_PER_TASK = 50_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long"


class OpenSequences:
    """Open sequences by the room they have left, in a segment tree over the possible rooms."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._open = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = {}

    def _count(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._open[node] += change
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        """Open a sequence, or return one, with ``room`` tokens left."""
        self._by_room.setdefault(room, []).append(sequence)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the sequence with the least room of ``length`` or more, with its room."""
        node = length + self._leaves
        if not self._open[node]:
            # Up to the first parent with something open to the right, then down to its least room.
            while node > 1 and (node & 1 or not self._open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node *= 2
                if not self._open[node]:
                    node += 1
        room = node - self._leaves
        self._count(room, -1)
        return self._by_room[room].pop(), room


class BestFit:
    """Places pieces, given longest first, into as few sequences of ``capacity`` as it can."""

    def __init__(self, capacity: int):
        self._capacity, self._open, self._made = capacity, OpenSequences(capacity), 0

    def place(self, length: int) -> tuple[int, int]:
        """The piece's sequence number and its offset there."""
        found = self._open.take_tightest(length)
        if found is None:
            sequence, room = self._made, self._capacity
            self._made += 1
        else:
            sequence, room = found
        if room > length:
            self._open.add(sequence, room - length)
        return sequence, self._capacity - room


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """The pieces of every document: where each starts, its length and a checksum of its ids.

    A missing text counts as empty and gives the end id alone.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_py() or b"" for text in batch.column("text"))
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), word_ids(tokenizer).texts_ids(texts), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch(
                [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(cut, PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, n_pieces: int, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Give every piece a sequence and its offset there; no sequence exceeds ``capacity`` tokens.

    ``pieces`` must give the same rows whenever it is read, so that a repeated task packs alike.
    """
    tasks = max(1, -(-n_pieces // PIECES_PER_TASK))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, first = BestFit(capacity), TaskContext.get().partitionId() << 33
        for batch in batches:
            places = [sequences.place(length) for length in batch.column("length").to_pylist()]
            found = np.array(places, np.int64).reshape(-1, 2)
            yield pa.record_batch(
                [*batch.columns, pa.array(found[:, 0] + first), pa.array(found[:, 1])],
                names=[*batch.schema.names, "sequence_id", "offset"],
            )

    dealt = pieces.repartition(tasks, F.xxhash64("doc_id", "piece", "ids_crc32"))
    ordered = dealt.sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32")
    return ordered.mapInArrow(pack, PACKED_SCHEMA)


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens; one row per piece.

    Reads only ``doc_id`` and ``text``. Repeated rows are packed each on its own; an empty table
    gives no row. Texts are tokenised once: the pieces are written to the shared folder first.
    """
    spark = documents.sparkSession
    path = new_folder(spark, "pieces")
    write_table(token_pieces(documents, tokenizer_path or word_tokenizer_path(), capacity), path)
    pieces = read_written(spark, path)
    return pack_pieces(pieces, pieces.count(), capacity)
