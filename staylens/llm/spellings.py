"""Groups spelling variants of the words of a corpus under their usual forms.

Two words are near if one letter inserted, deleted or replaced turns one into the other. All such edits
of a word are far too many to look up by a join, so tasks first probe them against Bloom filters of the
vocabulary, one for each word length, in which all bits of a word lie in one 64-bit block. The few edits
that pass are joined to the vocabulary itself, which removes the false ones.

A broadcast filter holds at most ``FILTER_BLOCKS`` blocks. A larger vocabulary is cut into
parts by its hashes, and the edits are probed against one part after the other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.sources.storage import new_folder, read_written, write_table

#: Letters that words consist of, once A-Z are lower-cased: a-z and the Latin-1 letters from À on, as bytes.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)
RUNS = re.compile(rb"[a-z\xC0-\xFF]+")
#: Different words that a task counts before it sends them on; bounds memory only.
COUNTED_WORDS = 500_000
#: Blocks of 64 bits, 4 words each on average: 16 MB for some 8 million words.
FILTER_BLOCKS = 1 << 21
WORDS_PER_BLOCK = 4
#: Letters whose replacements are generated at a time.
PROBED_LETTERS = 5_000

_WEIGHTS = np.cumprod(np.full(1 << 12, 0x9E3779B97F4A7C15, np.uint64))


def count_words(texts: DataFrame, min_letters: int) -> DataFrame:
    """How often each ``word`` of at least ``min_letters`` letters occurs in all texts."""

    def table(counts: Counter[bytes]) -> pa.RecordBatch:
        words = pa.array([word.decode("latin-1") for word in counts], pa.string())
        return pa.record_batch([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                # Every character beyond Latin-1 becomes one that is no letter.
                runs = RUNS.findall((text.as_py() or "").encode("latin-1", "replace").lower())
                counts.update(run for run in runs if len(run) >= min_letters)
                if len(counts) > COUNTED_WORDS:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def _weights(length: int) -> np.ndarray:
    """Factors of the letters in a hash; those beyond the table repeat it, which the exact join mends."""
    return np.resize(_WEIGHTS, length)


def word_hashes(letters: np.ndarray) -> np.ndarray:
    """A hash of each row of letters: their sum, weighted by place, and mixed."""
    return _mixed((letters * _weights(letters.shape[1])).sum(1, dtype=np.uint64))


def bits(hashes: np.ndarray) -> np.ndarray:
    """The four bits of a block that stand for each hash."""
    mask = np.zeros_like(hashes)
    for shift in (0, 6, 12, 18):
        mask |= np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
    return mask


def blocks(hashes: np.ndarray, n_blocks: int) -> np.ndarray:
    return (hashes >> np.uint64(32)) % np.uint64(n_blocks)


def parts(hashes: np.ndarray, n_parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(24)) & np.uint64(255)) % np.uint64(n_parts)


def _by_length(words: list[str]) -> Iterator[tuple[list[int], np.ndarray]]:
    """Places of the words of each length, and their letters, one word a row."""
    places: dict[int, list[int]] = {}
    for place, word in enumerate(words):
        places.setdefault(len(word), []).append(place)
    for length, found in places.items():
        step = max(1, PROBED_LETTERS // length)
        for at in range(0, len(found), step):
            some = found[at : at + step]
            data = "".join(words[place] for place in some).encode("latin-1")
            yield some, np.frombuffer(data, np.uint8).reshape(len(some), length)


def length_filters(vocabulary: DataFrame, sizes: dict[int, int], part: int, n_parts: int) -> dict[int, np.ndarray]:
    """A Bloom filter of the words of each length whose hash belongs to ``part``; ``sizes`` are in blocks."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, letters in _by_length(batch["word"].to_pylist()):
                hashes = word_hashes(letters)
                hashes = hashes[parts(hashes, n_parts) == part]
                length = letters.shape[1]
                columns = [np.full(len(hashes), length), blocks(hashes, sizes[length]).view(np.int64), bits(hashes).view(np.int64)]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["length", "block", "bits"])

    placed = vocabulary.select("word").mapInArrow(place, "length long, block long, bits long")
    merged = placed.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    lengths, places, masks = (merged[name].to_numpy() for name in ("length", "block", "bits"))
    filters = {length: np.zeros(size, np.uint64) for length, size in sizes.items()}
    for length in np.unique(lengths).tolist():
        here = lengths == length
        filters[length][places[here]] = masks[here].view(np.uint64)
    return filters


def probed_edits(letters: np.ndarray, filters: dict[int, np.ndarray], part: int, n_parts: int) -> Iterator[tuple[int, bytes]]:
    """Rows of letters with those of their edits that pass the filters.

    Edits are one letter left out, or replaced by a later one: so of two near words exactly one
    leads to the other.
    """
    length = letters.shape[1]
    weights, values = _weights(length), letters.astype(np.uint64)
    weighted = values * weights

    def passed(hashes: np.ndarray, of_length: int) -> np.ndarray:
        known = filters.get(of_length)
        if known is None or not len(known):
            return np.zeros(hashes.shape, bool)
        mask = bits(hashes)
        return (parts(hashes, n_parts) == part) & (known[blocks(hashes, len(known)).astype(np.int64)] & mask == mask)

    for at in range(0, length, PROBED_LETTERS):
        some = slice(at, at + PROBED_LETTERS)
        changes = (LETTERS.astype(np.uint64) - values[:, some, None]) * weights[some, None]
        found = passed(_mixed(weighted.sum(1)[:, None, None] + changes), length) & (LETTERS > letters[:, some, None])
        for row, place, letter in zip(*np.nonzero(found), strict=True):
            word = bytearray(letters[row].tobytes())
            word[at + place] = LETTERS[letter]
            yield int(row), bytes(word)
    if length > 1:
        before = np.cumsum(weighted, 1) - weighted
        moved = np.zeros_like(weighted)
        moved[:, 1:] = values[:, 1:] * weights[:-1]
        after = moved.sum(1)[:, None] - np.cumsum(moved, 1)
        # Leaving out either of two equal neighbours gives the same word.
        first = np.ones(letters.shape, bool)
        first[:, 1:] = letters[:, 1:] != letters[:, :-1]
        for row, place in zip(*np.nonzero(passed(_mixed(before + after), length - 1) & first), strict=True):
            word = letters[row].tobytes()
            yield int(row), word[:place] + word[place + 1 :]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs ``word`` and ``near`` of words that one edit parts, each pair once, with ``n`` and ``near_n``."""
    spark = vocabulary.sparkSession
    counted = vocabulary.groupBy(F.length("word").alias("length")).count().collect()
    n_parts = min(255, -(-sum(count for _, count in counted) // (FILTER_BLOCKS * WORDS_PER_BLOCK)) or 1)
    sizes = {length: -(-count // (WORDS_PER_BLOCK * n_parts)) for length, count in counted}
    found = None
    for part in range(n_parts):
        filters = spark.sparkContext.broadcast(length_filters(vocabulary, sizes, part, n_parts))

        def probe(batches: Iterator[pa.RecordBatch], filters=filters, part=part) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words, counts = batch["word"].to_pylist(), batch["n"].to_pylist()
                for some, letters in _by_length(words):
                    edits = [(words[some[row]], counts[some[row]], edit.decode("latin-1")) for row, edit in probed_edits(letters, filters.value, part, n_parts)]
                    columns = list(zip(*edits, strict=True)) or [[]] * 3
                    kinds = (pa.string(), pa.int64(), pa.string())
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["word", "n", "near"])

        passed = vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, near string")
        found = passed if found is None else found.unionByName(passed)
    return found.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and its ``root``: where one ends up who goes from each word on to its form.

    Each pass doubles the steps taken. A form is several times as frequent as its word, so chains are
    short and never closed.
    """
    spark = forms.sparkSession
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        path = new_folder(spark, "spelling-roots")
        write_table(reached, path)
        reached = read_written(spark, path)
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = reached.join(onward, "root", "left")
        if further.filter("next is not null").isEmpty():
            return reached
        reached = further.select("word", F.coalesce("next", "root").alias("root"))


def group_spellings(texts: DataFrame, min_letters: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Each frequent ``word`` of the texts with the ``form`` it is likely a variant of.

    Reads only ``text``. Words are runs of the letters A-Z, a-z and À-ÿ, with A-Z lower-cased; those
    of at least ``min_letters`` letters and ``min_count`` occurrences (``n``) are returned. ``form``
    is the most frequent word that one edit parts from it, the first in code-point order of equally frequent ones,
    if that occurs at least ``times`` as often (``form_n``), else null; ``root`` is the form's form and so on to
    the last, or the word itself. ``n_near`` counts all near words. Missing and empty texts have no
    words, repeated rows count each time, and an empty table gives an empty result.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    spark = texts.sparkSession
    path = new_folder(spark, "vocabulary")
    write_table(count_words(texts, min_letters).filter(F.col("n") >= min_count), path)
    vocabulary = read_written(spark, path)
    pairs = near_words(vocabulary)
    ways = F.array(F.struct("word", "near", F.col("near_n").alias("n")), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), "n"))
    nearest = F.min(F.struct((-F.col("way.n")).alias("fewer"), F.col("way.near").alias("near")))
    near = pairs.select(F.explode(ways).alias("way")).groupBy("way.word").agg(F.count("*").alias("n_near"), nearest.alias("nearest"))
    is_form = -F.col("nearest.fewer") >= times * F.col("n")
    judged = vocabulary.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("nearest.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, -F.col("nearest.fewer")).alias("form_n"),
    )
    path = new_folder(spark, "spellings")
    write_table(judged, path)
    judged = read_written(spark, path)
    roots = last_forms(judged.filter("form is not null"))
    rooted = judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return rooted.select("word", "form", "root", "n", "n_near", "form_n")
