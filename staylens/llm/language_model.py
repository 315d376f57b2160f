"""Scores texts by a log-bilinear neural language model trained on the corpus itself.

The model predicts the next token from the vectors of the five tokens before it, weighted by their
distance. It does so in two steps: first the token's class, then the word among those of the class. The most
frequent words are classes of their own, the next ``GROUPS * GROUP`` are put into classes of equal size by count and
ending, and all of these have vectors. Rare words share classes by their ending, and within one each has its share of the
class's occurrences. So every word has a normalised probability, at the cost of a few hundred scores.
Every task trains its own copy on all its documents by noise-contrastive estimation, and the copies are averaged after each pass.

Word counts cover all training documents. The frequent ones go to every task, at most
``SENT_WORDS`` of them; the others are joined to the documents that hold them.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.sources.storage import new_folder, read_written, write_table

#: Class 0 is the end of a text, then come classes of endings, single words and groups of words.
END, ENDINGS, SINGLES, GROUPS, GROUP = 0, 63, 64, 128, 128
FIRST_GROUP = 1 + ENDINGS + SINGLES
CLASSES = FIRST_GROUP + GROUPS
#: A token is its class, except that words in groups are numbered from ``FIRST_GROUP`` on, group by group.
TOKENS = FIRST_GROUP + GROUPS * GROUP
CLASS_OF = np.append(np.arange(FIRST_GROUP), np.repeat(np.arange(FIRST_GROUP, CLASSES), GROUP)).astype(np.uint8)
#: Words of similar counts, which are grouped by their ending.
BAND = 16 * GROUP
SENT_WORDS, LONGEST_SENT = 200_000, 64
CONTEXT, WIDTH, NOISE, WORD_NOISE = 5, 16, 32, 4
BATCH, PASSES, RATE, DAMPING = 1024, 1, 0.08, 0.17
SCORED, DRAWN = 65_536, 4096
#: Copies are averaged in pieces of so many numbers, so that no task ever holds many whole copies.
PIECE, AVERAGED_IN = 4096, 16
END_TOKEN = ""


def ending_class(word: bytes) -> int:
    """The class of a word that has none of its own, by its last two bytes."""
    return 1 + zlib.crc32(word[-2:]) % ENDINGS


def _ending_class_column(word: Column) -> Column:
    data = word.cast("binary")
    return (1 + F.crc32(F.substring(data, F.greatest(F.octet_length(word) - 1, F.lit(1)), F.lit(2))) % ENDINGS).cast("int")


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``count`` over all texts; each text's end counts as the empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(counts: Counter[bytes]) -> pa.RecordBatch:
            words = pa.array(counts.keys(), pa.binary()).cast(pa.string())
            return pa.record_batch([words, pa.array(counts.values(), pa.int64())], names=["word", "count"])

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update((text.as_py() or b"").lower().split())
                counts[b""] += 1
                if len(counts) > 500_000:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    return texts.select("text").mapInArrow(count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


class Parameters:
    """Vectors of tokens as context, of classes and of grouped words as prediction, and weights of distances.

    A context always ends in a one, so the last number of a class or word is its bias.
    """

    def __init__(self, values: np.ndarray):
        rows = np.cumsum([TOKENS, CLASSES, GROUPS * GROUP])
        self.values = values
        self.before, self.classes, self.words, self.distance = np.split(values.reshape(-1, WIDTH), rows)

    @classmethod
    def start(cls, shares: np.ndarray, within: np.ndarray) -> Parameters:
        """Small seeded vectors; without any context, classes and words in groups have their overall shares."""
        new = cls(np.random.default_rng(5).normal(0, 0.1, (TOKENS + CLASSES + GROUPS * GROUP + CONTEXT) * WIDTH).astype(np.float32))
        new.distance[:] = 1.0 / CONTEXT
        new.classes[:, -1], new.words[:, -1] = np.log(shares), np.log(np.maximum(within, 1e-12))
        return new

    def hidden(self, vectors: np.ndarray) -> np.ndarray:
        """What the vectors of the tokens before it tell about a token."""
        found = np.einsum("bcw,cw->bw", vectors, self.distance)
        found[:, -1] = 1
        return found


def assign_tokens(words: list[bytes]) -> np.ndarray:
    """The token of each of ``words``, which come with falling counts."""
    tokens = np.fromiter(map(ending_class, words), np.uint16, len(words))
    singles = tokens[:SINGLES]
    singles[:] = 1 + ENDINGS + np.arange(len(singles))
    for start in range(SINGLES, min(len(words), SINGLES + GROUPS * GROUP), BAND):
        band = sorted(range(start, min(start + BAND, len(words), SINGLES + GROUPS * GROUP)), key=lambda at: words[at][::-1])
        tokens[band] = FIRST_GROUP + start - SINGLES + np.arange(len(band))
    return tokens


def contexts(tokens: np.ndarray) -> np.ndarray:
    """The tokens before each token, nearest first; before a text's start there are ends.

    ``tokens`` holds whole texts, each closed by its end.
    """
    before = np.full((len(tokens), CONTEXT), END, np.uint16)
    ended = np.zeros(len(tokens), bool)
    for step in range(1, CONTEXT + 1):
        before[step:, step - 1] = tokens[:-step] if len(tokens) > step else tokens[:0]
        ended |= before[:, step - 1] == END
        before[ended, step - 1] = END
    return before


def word_noise(within: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Noise words to draw from for each group, and the logarithm of how many of each to expect for a token.

    Half of them are drawn by count and half evenly, so that no word of a group is hardly ever drawn.
    """
    used = within.reshape(GROUPS, GROUP) > 0
    chances = (within.reshape(GROUPS, GROUP) + used / np.maximum(used.sum(1, keepdims=True), 1)) / 2
    places = (np.arange(DRAWN) + 0.5) / DRAWN
    drawn = np.stack([np.minimum(np.searchsorted(np.cumsum(chance), places), GROUP - 1) for chance in chances])
    drawn += np.arange(GROUPS)[:, None] * GROUP
    expected = np.bincount(drawn.ravel(), minlength=GROUPS * GROUP) * (WORD_NOISE / DRAWN)
    return drawn.astype(np.uint16), np.log(np.maximum(expected, 1e-12)).astype(np.float32)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def _learn(values: np.ndarray, squares: np.ndarray, rows: np.ndarray, changes: np.ndarray) -> None:
    """Move each of ``rows`` by the sum of its ``changes``; the more it has moved before, the less."""
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    moved, total = ordered[starts], np.add.reduceat(changes[order], starts, axis=0)
    squares[moved] += total * total
    values[moved] += RATE * total / np.sqrt(squares[moved] + DAMPING)


def train(model: Parameters, squares: Parameters, tokens: np.ndarray, shares: np.ndarray, within: np.ndarray, seed: int) -> None:
    """One pass of noise-contrastive estimation over ``tokens``, in place.

    All tokens of a batch share its noise classes, so their scores are one matrix product; a word in a
    group is also told from a few others of the group. ``squares`` sums squared changes.
    """
    random, log_noise = np.random.default_rng(seed), np.log(shares * NOISE).astype(np.float32)
    drawn, log_drawn = word_noise(within)
    before = contexts(tokens)
    for at in range(0, len(tokens), BATCH):
        near, token = before[at : at + BATCH], tokens[at : at + BATCH]
        target, noise = CLASS_OF[token], random.choice(CLASSES, NOISE, p=shares).astype(np.uint8)
        vectors = model.before[near]
        hidden, real, false = model.hidden(vectors), model.classes[target], model.classes[noise]
        up = _sigmoid(log_noise[target] - (hidden * real).sum(1))
        down = -_sigmoid(hidden @ false.T - log_noise[noise])
        to_hidden = up[:, None] * real + down @ false

        grouped = np.flatnonzero(token >= FIRST_GROUP)
        if len(grouped):
            places = random.integers(0, DRAWN, (len(grouped), WORD_NOISE))
            words = np.column_stack([token[grouped] - np.uint16(FIRST_GROUP), drawn[target[grouped, None] - FIRST_GROUP, places]])
            inner, own = hidden[grouped], model.words[words]
            slopes = -_sigmoid(np.einsum("nkw,nw->nk", own, inner) - log_drawn[words])
            slopes[:, 0] += 1
            to_hidden[grouped] += np.einsum("nk,nkw->nw", slopes, own)
            _learn(model.words, squares.words, words.ravel(), (slopes[:, :, None] * inner[:, None]).reshape(-1, WIDTH))

        to_hidden[:, -1] = 0
        _learn(model.classes, squares.classes, np.append(target, noise), np.concatenate([up[:, None] * hidden, down.T @ hidden]))
        _learn(model.before, squares.before, near.ravel(), (to_hidden[:, None] * model.distance).reshape(-1, WIDTH))
        _learn(model.distance, squares.distance, np.arange(CONTEXT), np.einsum("bcw,bw->cw", vectors, to_hidden))


def _log_share(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log of the chosen one's share in each row of ``scores``, which are logs; overwrites them."""
    real = scores[np.arange(len(chosen)), chosen]
    return real - np.log(np.exp(scores, out=scores).sum(1))


def log10_tokens(model: Parameters, tokens: np.ndarray) -> np.ndarray:
    """The model's log10 probability of each token after those before it; of rare words, that of their class."""
    before, found = contexts(tokens), np.empty(len(tokens), np.float32)
    for first in range(0, len(tokens), SCORED):
        token = tokens[first : first + SCORED]
        logs, target, hidden = found[first : first + SCORED], CLASS_OF[token], np.empty((len(token), WIDTH), np.float32)
        for at in range(0, len(token), BATCH):
            some = slice(at, at + BATCH)
            hidden[some] = model.hidden(model.before[before[first : first + SCORED][some]])
            logs[some] = _log_share(hidden[some] @ model.classes.T, target[some])
        order = np.argsort(target, kind="stable")
        bounds = np.searchsorted(target[order], np.arange(FIRST_GROUP, CLASSES + 1)).tolist()
        for number, (start, end) in enumerate(pairwise(bounds)):
            if start < end:
                rows, word = order[start:end], number * GROUP
                scores = hidden[rows] @ model.words[word : word + GROUP].T
                logs[rows] += _log_share(scores, token[rows].astype(np.int64) - FIRST_GROUP - word)
    return found / np.float32(np.log(10))


def fit(encoded: DataFrame, shares: np.ndarray, within: np.ndarray) -> Parameters:
    """Train on all texts of ``encoded`` (column ``tokens``), averaging the tasks' copies by size."""
    model = Parameters.start(shares, within)
    schema = "piece int, weight double, numbers binary"

    def table(rows: list[tuple[int, float, np.ndarray]]) -> pa.RecordBatch:
        pieces, weights, numbers = zip(*rows, strict=True) if rows else ((), (), ())
        kept = [some.astype(np.float32).tobytes() for some in numbers]
        return pa.record_batch([pa.array(pieces, pa.int32()), pa.array(weights, pa.float64()), pa.array(kept, pa.binary())], names=["piece", "weight", "numbers"])

    def copy(values: np.ndarray, number: int):
        def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, squares, seen = Parameters(values.copy()), Parameters(np.zeros_like(values)), 0
            for batch in batches:
                tokens = np.frombuffer(b"".join(batch["tokens"].to_pylist()), np.uint16)
                train(own, squares, tokens, shares, within, number)
                seen += len(tokens)
            pieces = range(0, len(values), PIECE) if seen else ()
            yield table([(at // PIECE, float(seen), own.values[at : at + PIECE]) for at in pieces])

        return trained

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights: Counter[int] = Counter()
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, weight, numbers in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                weights[piece] += weight
                totals[piece] = totals.get(piece, 0.0) + weight * np.frombuffer(numbers, np.float32)
        yield table([(piece, weights[piece], total / weights[piece]) for piece, total in totals.items()])

    for number in range(PASSES):
        copies = encoded.select("tokens").mapInArrow(copy(model.values, number), schema)
        # One model of fixed size comes to the driver.
        values = model.values.copy()
        for row in copies.repartition(AVERAGED_IN, "piece").mapInArrow(average, schema).collect():
            values[row["piece"] * PIECE :][:PIECE] = np.frombuffer(row["numbers"], np.float32)
        model = Parameters(values)
    return model


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """Nearly ``most`` rows of ``counts``, or all if there are fewer: those with the greatest counts.

    Counts are put in steps first, so that only a few hundred numbers reach the driver. Of the last
    step, which fits only in part, a hash picks the words.
    """
    step = F.floor(8 * F.log2("count"))
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("n")).orderBy(F.desc("step")).collect()
    so_far = 0
    for row in steps:
        if so_far + row["n"] > most:
            # A little less than there is room for, since hashes don't share out words exactly.
            share = int(9_800 * (most - so_far) / row["n"])
            picked = (step == row["step"]) & (F.pmod(F.xxhash64("word"), F.lit(10_000)) < share)
            return counts.filter((step > row["step"]) | picked)
        so_far += row["n"]
    return counts


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score every row's whole text; rows where ``held_out`` holds aren't learnt from.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those found in
    training texts), ``train_tokens``, ``base_score`` (by word counts alone, each raised by one) and
    ``score`` (by the model), both log10 probabilities of the text. A missing text has its end only.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("binary").alias("text")
    )
    counts_path, encoded_path = new_folder(spark, "word-counts"), new_folder(spark, "encoded")
    write_table(count_words(texts.filter("not held_out")), counts_path)
    counts = read_written(spark, counts_path)
    n_tokens, n_types = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    short = counts.filter(F.octet_length("word").between(1, LONGEST_SENT))
    sent = frequent_words(short, SENT_WORDS).orderBy(F.desc("count"), "word").collect()
    words = [row["word"].encode() for row in sent]
    word_tokens, word_counts = assign_tokens(words), np.array([row["count"] for row in sent], np.float64)
    ends = counts.filter(F.col("word") == END_TOKEN).first()
    by_ending = counts.filter(F.col("word") != END_TOKEN).groupBy(_ending_class_column(F.col("word")).alias("class"))
    sizes, types = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in by_ending.agg(F.sum("count").alias("n"), F.count("*").alias("types")).collect():
        sizes[row["class"]], types[row["class"]] = row["n"], row["types"]
    # Words with vectors don't count for the class of their ending.
    known_by_model = SINGLES + GROUPS * GROUP
    endings = np.fromiter(map(ending_class, words[:known_by_model]), np.int64)
    sizes -= np.bincount(endings, word_counts[:known_by_model], CLASSES)
    types -= np.bincount(endings, minlength=CLASSES)
    log_room = np.log10(sizes + types + 1)
    sizes += np.bincount(CLASS_OF[word_tokens[:known_by_model]], word_counts[:known_by_model], CLASSES)
    sizes[END] = ends["count"] if ends else 0
    shares = (sizes + 1) / (sizes + 1).sum()
    grouped = slice(SINGLES, known_by_model)
    within = np.bincount(word_tokens[grouped].astype(np.int64) - FIRST_GROUP, word_counts[grouped], GROUPS * GROUP).reshape(GROUPS, GROUP)
    within = (within / np.maximum(within.sum(1, keepdims=True), 1)).ravel()
    log_all = float(np.log10(n_tokens + n_types + 1))

    known = {word: at for at, word in enumerate(words)}
    tokens_of = np.append(word_tokens, np.uint16(END))
    log_counts = np.log10(np.append(word_counts, sizes[END]) + 1.0)
    is_rare = (tokens_of != END) & (tokens_of <= ENDINGS)
    log_within = np.where(is_rare, log_counts - log_room[CLASS_OF[tokens_of]], 0.0)
    shared = spark.sparkContext.broadcast((known, tokens_of, log_counts, log_within))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, tokens_of, log_counts, log_within = shared.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = (text.as_py() or b"").lower().split()
                places = np.fromiter((known.get(word, -2) for word in words), np.int64, len(words))
                rare = [words[at] for at in np.flatnonzero(places == -2).tolist()]
                tokens = np.append(tokens_of[places], np.uint16(END))
                tokens[:-1][places == -2] = [ending_class(word) for word in rare]
                found = np.append(places[places != -2], len(tokens_of) - 1)
                rows.append((tokens.tobytes(), len(words) + 1, len(found) - (log_counts[-1] == 0), log_counts[found].sum(), log_within[found].sum(), rare))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()))
            yield pa.record_batch(
                [batch["doc_id"], batch["held_out"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=["doc_id", "held_out", "tokens", "n_tokens", "n_known", "log_counts", "log_within", "rare"],
            )

    encoded_schema = (
        "doc_id long, held_out boolean, tokens binary, n_tokens long, n_known long, log_counts double, log_within double, rare array<binary>"
    )
    write_table(texts.mapInArrow(encode, encoded_schema).withColumn("row", F.monotonically_increasing_id()), encoded_path)
    encoded = read_written(spark, encoded_path)
    model = fit(encoded.filter("not held_out"), shares, within)

    rare = encoded.select("row", F.explode(F.col("rare").cast("array<string>")).alias("word")).groupBy("row", "word").count().withColumnRenamed("count", "times")
    counted = rare.join(counts, "word", "left").withColumn("log_count", F.log10(F.coalesce("count", F.lit(0)) + 1.0))
    rooms = F.array(*map(F.lit, log_room.tolist()))
    within = F.col("log_count") - F.get(rooms, _ending_class_column(F.col("word")))
    sums = counted.groupBy("row").agg(
        F.sum(F.when(F.col("count").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.col("log_count")).alias("rare_counts"),
        F.sum(F.col("times") * within).alias("rare_within"),
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, texts, size = [], [], 0

            def close() -> list[float]:
                lengths = np.array(list(map(len, texts))) // 2
                logs = log10_tokens(model, np.frombuffer(b"".join(texts), np.uint16)).astype(np.float64)
                return np.add.reduceat(logs, np.cumsum(lengths) - lengths).tolist()

            for tokens in batch["tokens"]:
                texts.append(tokens.as_py())
                size += len(texts[-1])
                if size > 2_000_000:
                    sums += close()
                    texts, size = [], 0
            sums += close() if texts else []
            yield pa.record_batch([batch["row"], pa.array(sums, pa.float64())], names=["row", "log_tokens"])

    token_scores = encoded.select("row", "tokens").mapInArrow(score, "row long, log_tokens double")
    done = encoded.drop("tokens", "rare").join(token_scores, "row").join(sums, "row", "left").fillna(0)
    return done.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("rare_known")).alias("n_known"), F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.col("rare_counts") - F.col("n_tokens") * log_all).alias("base_score"),
        (F.col("log_tokens") + F.col("log_within") + F.col("rare_within")).alias("score"),
    )
