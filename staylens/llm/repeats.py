"""Removal of long passages that an earlier document already holds.

The texts are taken as paths through one de Bruijn graph: every 13 words in a row are an edge. An
edge is repeated if it starts in several documents, and belongs to the one with the smallest id.
Each task first settles what repeats among its own documents, so a passage found everywhere is sent
on once by each task and not once by each document. What is left is dealt out by a run of words that neighbouring edges
share, with the place it came from, and repeated edges that lie in a later document are sent back there. In the text
they follow each other without branching, so they join up to whole passages, and all words of these
go.

Edges are compared by a hash and not word by word: 48 bits within slices of some 100,000 edges,
however many slices there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_WORDS = 13
#: Edges are dealt out by the least run of so many words in them, which keeps passages together.
KEY_WORDS = 5
#: Edges that a task compares among its own documents at a time; bounds memory only.
TASK_EDGES = 2_000_000
CHARACTERS_PER_PART = 5_000_000
#: Slices of edges for each part, so that parts come out even.
SLICES = 8
CACHED_WORDS = 500_000
LAST_ID = (1 << 63) - 1

HASH_BYTES = 6

SLICE_SCHEMA = "slice int, hashes binary, places binary, ids binary, marks binary, counts binary"


class WordHashes(dict):
    """Hashes of words (UTF-8 bytes), the same in every process."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh3_64_intdigest

        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxh3_64_intdigest(word)
        return value


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` words in a row, from the hashes of the words."""
    n = len(codes) - length + 1
    runs = np.zeros(n, np.uint64)
    for at in range(length):
        runs *= np.uint64(0x9E3779B97F4A7C15)
        runs += codes[at : at + n]
    runs ^= runs >> np.uint64(31)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    return runs ^ (runs >> np.uint64(29))


def text_edges(text: bytes, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's edges, and of the least run of ``KEY_WORDS`` words within each.

    Neighbouring edges mostly share that run, wherever the passage stands.
    """
    words = text.split()
    if len(words) < EDGE_WORDS:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    edges, runs = run_hashes(codes, EDGE_WORDS), run_hashes(codes, KEY_WORDS)
    least = runs[: len(edges)].copy()
    for at in range(1, EDGE_WORDS - KEY_WORDS + 1):
        np.minimum(least, runs[at : at + len(edges)], out=least)
    return edges, least


def first_ids(edges: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each edge, the smallest id among all equal ones."""
    order = np.lexsort((ids, edges))
    ordered = edges[order]
    starts = np.flatnonzero(np.diff(ordered, prepend=ordered[:1] + np.uint64(1)))
    first = np.empty(len(edges), np.int64)
    first[order] = np.repeat(ids[order[starts]], np.diff(starts, append=len(edges)))
    return first


def _mixed(values: np.ndarray) -> np.ndarray:
    """Hashes spread evenly again; the least of several are mostly small."""
    return (values * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(20)


def _planes(values: np.ndarray, kept: int) -> bytes:
    """Byte planes of whole numbers, lowest first; small numbers leave planes of zeros to compress."""
    width = values.dtype.itemsize
    return values.view(np.uint8).reshape(-1, width)[:, :kept].T.tobytes()


def _from_planes(data: bytes, kind: str, kept: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(kept, -1)
    values = np.zeros((planes.shape[1], np.dtype(kind).itemsize), np.uint8)
    values[:, :kept] = planes.T
    return values.reshape(-1).view(kind)


def _runs(sliced: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Slice, start and end of each stretch of equal slices."""
    starts = np.flatnonzero(np.diff(sliced, prepend=-1))
    yield from zip(sliced[starts].tolist(), starts.tolist(), np.append(starts[1:], len(rows)).tolist(), strict=True)


def repeated_places(texts: DataFrame, parts: int) -> DataFrame:
    """Places in each text (``id``, ``mark``) where an edge starts that an earlier document holds.

    Every edge travels with its place, so both are written small: by differences, in byte planes.
    """
    slices = parts * SLICES

    def settle(ids: np.ndarray, marks: np.ndarray, found: list[np.ndarray], keys: list[np.ndarray]) -> Iterator[tuple]:
        by_id = np.argsort(ids, kind="stable")
        ids, marks = ids[by_id], marks[by_id]
        found, keys = [found[at] for at in by_id], [keys[at] for at in by_id]
        counts = np.array(list(map(len, found)))
        edges, rows = np.concatenate(found), np.repeat(np.arange(len(found)), counts)
        places = np.arange(len(edges)) - np.repeat(np.cumsum(counts) - counts, counts)
        late = first_ids(edges, ids[rows]) < ids[rows]
        # Slice -1 holds what is settled; it needs no hash and is spread by text.
        sliced = np.where(late, -1 - rows % slices, (_mixed(np.concatenate(keys)) % np.uint64(slices)).astype(np.int64))
        order = np.lexsort((places, rows, sliced))
        edges, rows, places, sliced = edges[order], rows[order], places[order], sliced[order]
        for number, start, end in _runs(sliced, rows):
            own = rows[start:end]
            starts = np.flatnonzero(np.diff(own, prepend=-1))
            steps = np.diff(places[start:end], prepend=0)
            steps[starts] = places[start:end][starts]
            yield (
                number,
                _planes(edges[start:end], HASH_BYTES) if number >= 0 else b"",
                _planes(steps.astype("<u4"), 4),
                _planes(np.diff(ids[own[starts]].view(np.uint64), prepend=np.uint64(0)), 8),
                marks[own[starts]].tobytes(),
                _planes(np.diff(starts, append=len(own)).astype("<u4"), 4),
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        schema = pa.schema([("slice", pa.int32())] + [(name, pa.binary()) for name in ("hashes", "places", "ids", "marks", "counts")])

        def table(found: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            ids, marks, edges, keys = zip(*found, strict=True)
            rows = list(settle(np.array(ids, np.int64), np.array(marks, np.int8), list(edges), list(keys)))
            return pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

        found, size = [], 0
        for batch in batches:
            for id_, mark, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2], strict=True):
                edges, keys = text_edges(text.as_py() or b"", hashes)
                if len(edges):
                    found.append((id_, mark, edges, keys))
                    size += len(edges)
                if size >= TASK_EDGES:
                    yield table(found)
                    found, size = [], 0
        if found:
            yield table(found)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, list[np.ndarray]] = {"edges": [], "ids": [], "marks": [], "places": []}

        def places_by_text(ids: np.ndarray, marks: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
            order = np.lexsort((marks, ids))
            ids, marks, places = ids[order], marks[order], places[order].astype("<u4")
            new = np.flatnonzero((np.diff(ids, prepend=ids[:1] - 1) != 0) | (np.diff(marks, prepend=marks[:1] - 1) != 0))
            data = [part.tobytes() for part in np.split(places, new[1:])] if len(new) else []
            return pa.record_batch([pa.array(ids[new]), pa.array(marks[new]), pa.array(data, pa.binary())], names=["id", "mark", "places"])

        for batch in batches:
            for row in batch.to_pylist():
                counts = _from_planes(row["counts"], "<u4", 4).astype(np.int64)
                steps = _from_planes(row["places"], "<u4", 4).astype(np.int64)
                total, starts = np.cumsum(steps), np.cumsum(counts) - counts
                places = total - np.repeat(total[starts] - steps[starts], counts)
                ids = np.repeat(np.cumsum(_from_planes(row["ids"], "<u8", 8)).view(np.int64), counts)
                marks = np.repeat(np.frombuffer(row["marks"], np.int8), counts)
                if row["slice"] < 0:
                    yield places_by_text(ids, marks, places)
                    continue
                # The slice number fills the upper bits: parts hold several slices.
                edges = _from_planes(row["hashes"], "<u8", HASH_BYTES) | np.uint64((row["slice"] & 0xFFFF) << 48)
                values = (edges, ids, marks, places.astype(np.uint32))
                for part, value in zip(kept.values(), values, strict=True):
                    part.append(value)
        if kept["edges"]:
            edges, ids, marks, places = map(np.concatenate, kept.values())
            late = first_ids(edges, ids) < ids
            yield places_by_text(ids[late], marks[late], places[late])

    dealt = texts.mapInArrow(cut, SLICE_SCHEMA).repartition(parts, "slice")
    return dealt.mapInArrow(compare, "id long, mark tinyint, places binary")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Every row's ``n_words``, ``n_removed`` and ``kept_text``: its other words, parted by spaces.

    Reads only ``doc_id`` and ``text``. A missing text has no words. Rows that share an id aren't
    earlier than each other, and are told apart by 8 bits of their texts' hash; a missing id comes
    last.
    """
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"), F.shiftright(F.xxhash64("text"), 56).cast("tinyint").alias("mark"), F.col("text").cast("binary").alias("text")
    )
    characters = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    places = repeated_places(texts, characters // CHARACTERS_PER_PART + 1)
    by_text = places.groupBy("id", "mark").agg(F.collect_list("places").alias("places"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, places in zip(batch["text"], batch["places"], strict=True):
                words = (text.as_py() or b"").split()
                removed = 0
                if places.is_valid and words:
                    starts = np.frombuffer(b"".join(places.as_py()), "<u4")
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + EDGE_WORDS, -1)
                    covered = np.cumsum(change[:-1]) > 0
                    removed = int(covered.sum())
                    kept.append(b" ".join(words[at] for at in np.flatnonzero(~covered).tolist()))
                else:
                    kept.append(b" ".join(words))
                n_words.append(len(words))
                n_removed.append(removed)
            yield pa.record_batch(
                [batch["id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )

    joined = texts.join(by_text, ["id", "mark"], "left").select("id", "text", "places")
    kept = joined.mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept_text string")
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST_ID)))
