"""Groups of documents that share most of their word shingles.

Each set of shingles has a signature of coordinates, each the least of its shingles in an order of
its own; two sets agree on a coordinate with a probability equal to their similarity. Sets are
posted under their coordinates' values, three neighbouring coordinates at a time, since one alone
brings together too much that is unlike. Within a posting list agreeing coordinates are counted, and
pairs with enough of them are confirmed there and then on the full sets.

Only links that join two groups leave a posting list, at most one less than it has sets, however
many pairs are alike. Most groups come together in a first round, which looks at a few lists and, where
one is long, only within blocks of it. The second round takes all lists that still hold several groups and
compares every two sets of different groups; the sets of a list's main group, often nearly all of
them, then only meet those outside it. Documents with equal sets are taken as one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.components import connected_components
from staylens.llm.repeats import LAST_ID, WordHashes
from staylens.operators import salted_join
from staylens.sources.storage import new_folder, read_written, write_table

#: With 16 posts of 3 coordinates, a pair of similarity 0.8 shares none once in 100,000 times.
POSTS, TOGETHER = 16, 3
COORDINATES = POSTS * TOGETHER
#: Agreeing coordinates at which a pair is worth confirming: 0.8 gives fewer once in 100,000 times.
MATCHES = 26
#: Posts whose lists the first round looks at: a pair of similarity 0.8 shares none of them once in 18 times.
FIRST_POSTS = 4
#: Shingles that a task compares at a time; longer posting lists are cut into blocks.
BLOCK_SHINGLES = 500_000
SET_BYTES = 5

_MULTIPLIERS = np.random.default_rng(20).integers(1, 1 << 62, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes, hashes: WordHashes, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; all words as one if there are fewer."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(codes) - size + 1)
    runs = np.full(n, min(size, len(codes)), np.uint64)
    for at in range(min(size, len(codes))):
        runs *= np.uint64(0x9E3779B97F4A7C15)
        runs += codes[at : at + n]
    runs ^= runs >> np.uint64(31)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(runs ^ (runs >> np.uint64(29)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least shingle in each coordinate's order."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        orders = shingles[at : at + 4096] * _MULTIPLIERS[:, None]
        orders ^= orders >> np.uint64(32)
        orders *= np.uint64(0xD6E8FEB86659FD93)
        np.minimum(least, orders.min(1), out=least)
    return least


def _set_id(shingles: np.ndarray) -> int:
    """A hash of a whole set."""
    from xxhash import xxh3_64_intdigest

    return int(np.uint64(xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "text").alias("row")


def describe_sets(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Each row's set: its ``set_id`` (null if empty), size, posts and one byte of each coordinate.

    ``row`` is a hash of the row's id and text.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py() or b"", hashes, shingle_words)
                if len(shingles):
                    least = signature(shingles)
                    posts = least.reshape(POSTS, TOGETHER) >> np.uint64(3)
                    posts = (posts * np.array([3, 5, 7], np.uint64)).sum(1) ^ (np.arange(POSTS, dtype=np.uint64) << np.uint64(58))
                    rows.append((len(shingles), _set_id(shingles), posts.view(np.int64), (least >> np.uint64(20)).astype(np.uint8).tobytes()))
                else:
                    rows.append((0, None, None, None))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
            yield pa.record_batch(
                [batch["row"], batch["doc_id"], *(pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True))],
                names=["row", "doc_id", "n_shingles", "set_id", "posts", "coordinates"],
            )

    texts = documents.select(_row_hash(), F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(describe, "row long, doc_id long, n_shingles long, set_id long, posts array<long>, coordinates binary")


def _sizes_allow(sizes: np.ndarray, size: int, least_percent: int) -> np.ndarray:
    """Whether sets of these sizes can be alike enough at all."""
    return 100 * np.minimum(sizes, size) >= least_percent * np.maximum(sizes, size)


def _shingle_bits(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bits for each set, in 64-bit words: which of the shingles found in several sets it has."""
    values, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) * (counts > 1)
    table = np.zeros((len(sets), shared.max() // 64 + 1), np.uint64)
    for row, found in enumerate(np.split(shared[places], np.cumsum([len(one) for one in sets[:-1]]))):
        # Place 0 stands for all shingles of a single set.
        line = np.zeros(table.shape[1] * 64, bool)
        line[found] = True
        line[0] = False
        table[row] = np.packbits(line).view(np.uint64)
    return table


def joining_links(sets: list[np.ndarray], coordinates: np.ndarray, groups: np.ndarray, least_percent: int) -> list[tuple[int, int]]:
    """Pairs of places in a posting list whose sets are alike enough and join two groups.

    Together they join all groups that any pair of the list links; pairs within a group are left out.
    """
    table, lengths, groups, links = _shingle_bits(sets), np.array([len(one) for one in sets]), groups.copy(), []
    for at in range(1, len(sets)):
        near = np.flatnonzero((groups[:at] != groups[at]) & _sizes_allow(lengths[:at], lengths[at], least_percent))
        matches = (coordinates[near] == coordinates[at]).sum(1)
        near = near[np.argsort(-matches, kind="stable")][: int((matches >= MATCHES).sum())]
        # The most alike one often joins the group of all others, which then need no look.
        tries = 1
        while len(near):
            some, near = near[:tries], near[tries:]
            shared = np.bitwise_count(table[some] & table[at]).sum(1, dtype=np.int64)
            for other in some[100 * shared >= least_percent * (lengths[some] + lengths[at] - shared)].tolist():
                if groups[other] != groups[at]:
                    links.append((other, at))
                    groups[groups == groups[other]] = groups[at]
            near, tries = near[groups[near] != groups[at]], tries * 16
    return links


def _links_in_lists(listed: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """Links between the sets that meet, as ``one`` and ``other``.

    ``listed`` has a row for each ``post`` and ``meeting`` of a ``set_id``, with the ``group`` it is in.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members, found = None, [], []

        def close() -> None:
            if len(members) > 1:
                ids, groups, coordinates, shingles = zip(*members, strict=True)
                table = np.frombuffer(b"".join(coordinates), np.uint8).reshape(len(ids), -1)
                links = joining_links([_unpacked(data) for data in shingles], table, np.array(groups), least_percent)
                found.extend((ids[one], ids[other]) for one, other in links)

        for batch in batches:
            posts, meetings, *columns = (column.to_pylist() for column in batch.columns)
            for now, member in zip(zip(posts, meetings, strict=True), zip(*columns, strict=True), strict=True):
                if now != key:
                    close()
                    key, members = now, []
                members.append(member)
            yield pa.record_batch([pa.array([link[side] for link in found], pa.int64()) for side in (0, 1)], names=["one", "other"])
            found.clear()
        close()
        yield pa.record_batch([pa.array([link[side] for link in found], pa.int64()) for side in (0, 1)], names=["one", "other"])

    full = listed.join(sets.select("set_id", "coordinates", "shingles"), "set_id")
    full = full.select("post", "meeting", "set_id", "group", "coordinates", "shingles")
    full = full.repartition("post", "meeting").sortWithinPartitions("post", "meeting", "set_id")
    return full.mapInArrow(compare, "one long, other long").distinct()


def _unpacked(data: bytes) -> np.ndarray:
    """The shingles of a packed set."""
    wide = np.zeros((len(data) // SET_BYTES, 8), np.uint8)
    wide[:, :SET_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, SET_BYTES)
    return wide.view(np.uint64).ravel()


def links_within_blocks(sets: DataFrame, least_percent: int) -> DataFrame:
    """Links found in the lists of the first posts; each block of a long list is looked at on its own."""
    posted = sets.select(F.explode(F.slice("posts", 1, FIRST_POSTS)).alias("post"), "set_id", "n_shingles")
    lists = posted.groupBy("post").agg(F.count("*").alias("n"), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("n_blocks"))
    listed = posted.join(lists.filter("n > 1"), "post").withColumn("meeting", F.pmod("set_id", "n_blocks"))
    return _links_in_lists(listed.select("post", "meeting", "set_id", F.col("set_id").alias("group")), sets, least_percent)


def links_between_groups(sets: DataFrame, groups: DataFrame, least_percent: int) -> DataFrame:
    """Links found in all lists that hold sets of several groups.

    ``groups`` tells the ``group`` of each ``set_id`` that isn't one of its own. Blocks of a list's
    main group meet every block of the other sets, and those also meet each other.
    """
    grouped = sets.join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    posted = grouped.select(F.explode("posts").alias("post"), "set_id", "group", "n_shingles")
    weighed = posted.groupBy("post", "group").agg(F.sum("n_shingles").alias("weight")).groupBy("post")
    lists = weighed.agg(F.max(F.struct("weight", "group")).alias("main"), F.sum("weight").alias("weight"), F.count("*").alias("n"))
    mixed = lists.filter("n > 1").select(
        "post",
        F.col("main.group").alias("main"),
        F.ceil(F.col("main.weight") / BLOCK_SHINGLES).alias("p"),
        F.ceil((F.col("weight") - F.col("main.weight")) / BLOCK_SHINGLES).alias("q"),
    )
    p, q, zero = F.col("p"), F.col("q"), F.lit(0).cast("long")
    block = F.pmod("set_id", F.when(F.col("group") == F.col("main"), p).otherwise(q))
    with_others = F.transform(F.sequence(zero, q - 1), lambda other: F.col("block") * q + other)
    with_main = F.transform(F.sequence(zero, p - 1), lambda other: other * q + F.col("block"))
    each_other = F.transform(
        F.filter(F.sequence(zero, q - 1), lambda other: other != F.col("block")),
        lambda other: p * q + F.least(other, "block") * q + F.greatest(other, "block"),
    )
    meetings = F.when(F.col("group") == F.col("main"), with_others).otherwise(F.concat(with_main, each_other))
    listed = posted.join(mixed, "post").withColumn("block", block).withColumn("meeting", F.explode(meetings))
    return _links_in_lists(listed.select("post", "meeting", "set_id", "group"), sets, least_percent)


def full_sets(wanted: DataFrame, documents: DataFrame, shingle_words: int) -> DataFrame:
    """``set_id`` and all ``shingles`` of each ``row`` in ``wanted``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [shingle_set(text.as_py() or b"", hashes, shingle_words) for text in batch["text"]]
            found = [(_set_id(s), s.view(np.uint8).reshape(-1, 8)[:, :SET_BYTES].tobytes()) for s in found if len(s)]
            ids, data = zip(*found, strict=True) if found else ([], [])
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(data, pa.binary())], names=["set_id", "shingles"])

    texts = documents.select(_row_hash(), F.col("text").cast("binary").alias("text")).join(wanted.select("row"), "row", "left_semi")
    return texts.select("text").mapInArrow(sets, "set_id long, shingles binary").dropDuplicates(["set_id"])


def group_near_duplicates(documents: DataFrame, shingle_words: int = 5, least_percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    ``component_id`` is the smallest id of the documents linked with it, and ``kept`` says whether
    that is its own. Reads only ``doc_id`` and ``text``. Missing and empty texts, and those without words, are
    linked with nothing. Of rows that repeat the kept id and text, all are kept; a missing id comes last.
    An empty table gives an empty result.
    """
    spark = documents.sparkSession

    def written(table: DataFrame, label: str) -> DataFrame:
        path = new_folder(spark, label)
        write_table(table, path)
        return read_written(spark, path)

    described = written(describe_sets(documents, shingle_words), "signatures")
    # One row stands for all with an equal set, the same one whenever this is computed again.
    one = F.min(F.struct("row", "n_shingles", "posts", "coordinates")).alias("one")
    # Nodes are ordered by the least document id of their set.
    least_id = F.coalesce(F.min("doc_id"), F.lit(LAST_ID)).alias("doc_id")
    different = described.filter("set_id is not null").groupBy("set_id").agg(one, least_id)
    different = written(different.select("set_id", "one.*", F.struct("doc_id", "set_id").alias("node")), "sets")
    posted = different.select(F.explode("posts").alias("post"), "set_id")
    met = posted.join(posted.groupBy("post").count().filter("count > 1"), "post", "left_semi").select("set_id").distinct()
    near = different.join(met, "set_id", "left_semi")
    near = written(near.join(full_sets(near, documents, shingle_words), "set_id"), "near")
    nodes = near.select("set_id", "node")

    def joined(links: DataFrame) -> DataFrame:
        for end, name in (("one", "a"), ("other", "b")):
            links = links.join(nodes.select(F.col("set_id").alias(end), F.col("node").alias(name)), end)
        return connected_components(links.select("a", "b"))

    links = written(links_within_blocks(near, least_percent), "links")
    groups = joined(links).select("node.set_id", F.col("component.set_id").alias("group"))
    more = written(links_between_groups(near, groups, least_percent), "links")
    components = joined(links.unionByName(more)).select("node.set_id", F.col("component.doc_id").alias("component_id"))
    smallest = different.join(components, "set_id", "left").select("set_id", F.coalesce("component_id", "node.doc_id").alias("component_id"))
    # Very many documents may have one and the same set.
    rows = described.select("doc_id", "n_shingles", "set_id")
    linked = salted_join(rows.filter("set_id is not null"), written(smallest, "smallest"), ["set_id"])
    alone = rows.filter("set_id is null").withColumn("component_id", F.col("doc_id"))
    grouped = linked.unionByName(alone).withColumn("component_id", F.when(F.col("component_id") != LAST_ID, F.col("component_id")))
    return grouped.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
