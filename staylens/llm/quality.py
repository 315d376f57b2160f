"""Document quality by weak supervision: many simple rules vote, and none decides alone.

Every rule looks at counts of a text and votes good, votes bad or abstains in between. Expectation
maximisation over how often each combination of votes occurs estimates, without labels, how many
texts are good or have a certain kind of flaw, and how often each rule votes good on them. So a rule
whose bad votes no other rule bears out is outvoted. A document is kept unless it is then more likely
flawed than good. Only the votes' combinations are brought together, at most 3 to the number of
rules, however many documents there are.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.sources.storage import new_folder, read_written, write_table

SYMBOLS = "#*$%&|<>"
WINDOW = 3
#: Bytes that are no digits or marks: letters, white space and all beyond ASCII.
NO_MARKS = (string.ascii_letters + string.whitespace).encode() + bytes(range(128, 256))
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_capitals", "n_marks")
COUNT_SCHEMA = "doc_id long, " + ", ".join(f"{name} long" for name in COUNT_COLUMNS)


def repeated_window_words(codes: np.ndarray, n_codes: int, window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more in the text."""
    n = len(codes) - window + 1
    if n < 2:
        return 0
    keys, n_keys = codes[:n], n_codes
    for step in range(1, window):
        keys = keys * n_codes + codes[step : step + n]
        if n_keys * n_codes > 1 << 40:
            keys = np.unique(keys, return_inverse=True)[1]
            n_keys = n
        else:
            n_keys *= n_codes
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    found = np.zeros(n, bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    covered = np.zeros(len(codes), bool)
    for step in range(window):
        covered[step : step + n] |= found
    return int(covered.sum())


def text_counts(text: str) -> tuple[int, ...]:
    """The values of ``COUNT_COLUMNS`` for one text."""
    data = text.encode()
    words = data.split()
    if not words:
        return (0,) * len(COUNT_COLUMNS)
    codes: dict[bytes, int] = {}
    ids = np.array([codes.setdefault(word, len(codes)) for word in words], np.int64)
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text) - (len(data) - sum(map(len, words))),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(ids, len(codes)),
        len(lines),
        len(codes),
        sum(map(str.isupper, text)) if not text.islower() else 0,
        len(data.translate(None, NO_MARKS)),
    )


def document_counts(documents: DataFrame) -> DataFrame:
    """``COUNT_COLUMNS`` of every whole text; a missing text has none of anything."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_counts(text.as_py() or "") for text in batch.column("text")], np.int64)
            columns = rows.reshape(-1, len(COUNT_COLUMNS)).T
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, columns)], names=["doc_id", *COUNT_COLUMNS])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, COUNT_SCHEMA)


class QualityRule(NamedTuple):
    """Votes bad or good where one of the two conditions holds; speaks for one kind of flaw."""

    flaw: str
    bad: Column
    good: Column


def quality_rules() -> dict[str, QualityRule]:
    """The rules over ``COUNT_COLUMNS``. Texts without words get no vote."""
    words, lines = F.nullif(F.col("n_words"), F.lit(0)), F.nullif(F.col("n_lines"), F.lit(0))
    characters = F.nullif(F.col("word_chars"), F.lit(0))
    word_length, symbols, marks = characters / words, F.col("n_symbols") / words, F.col("n_marks") / characters
    same_lines, repeats = F.col("n_dup_lines") / lines, F.col("n_repeat_words") / words
    distinct, capitals = F.col("n_distinct_words") / words, F.col("n_capitals") / characters
    return {
        "word_length": QualityRule("noisy", (word_length < 3) | (word_length > 10), word_length.between(4, 7)),
        "symbols": QualityRule("noisy", symbols > 0.1, symbols < 0.02),
        "marks": QualityRule("noisy", marks > 0.2, marks < 0.06),
        "same_lines": QualityRule("repetitive", same_lines > 0.4, same_lines < 0.1),
        "repeated_words": QualityRule("repetitive", repeats > 0.4, repeats < 0.1),
        "distinct_words": QualityRule("repetitive", (distinct < 0.3) & (repeats > 0.2), distinct > 0.5),
        "capitals": QualityRule("repetitive", capitals > 0.3, capitals < 0.1),
    }


def fit_votes(votes: np.ndarray, counts: np.ndarray, flaws: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a document is good, for each combination of votes.

    ``votes`` has a row for each combination seen (1 good, -1 bad, 0 none), ``counts`` how many
    documents cast it, and ``flaws`` the number of the flaw that each rule speaks for. A text is
    good or has one of the flaws; each of these classes has a share of all texts and, for each rule,
    a share of good among its votes. At first rules are taken to be right 19 times in 20 on good texts and 4 times
    in 5 on texts with their flaw, which counts like 20 votes; the rest is estimated.
    """
    n_flaws = flaws.max(initial=0) + 1
    first = np.full((n_flaws + 1, votes.shape[1]), 0.95)
    first[1:][flaws == np.arange(n_flaws)[:, None]] = 0.2
    first_shares = np.array([0.8] + [0.2 / n_flaws] * n_flaws)
    says_good, shares, chance = first, first_shares, np.ones((len(votes), n_flaws + 1))
    for _ in range(rounds):
        logs = np.log(shares) + (votes > 0) @ np.log(says_good).T + (votes < 0) @ np.log1p(-says_good).T
        chance = np.exp(logs - logs.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        texts = (chance * counts[:, None]).T
        says_good = (texts @ (votes > 0) + 20 * first) / (texts @ (votes != 0) + 20)
        shares = (texts.sum(1) + 10 * first_shares) / (counts.sum() + 10)
    return chance[:, 0]


def judge_quality(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``COUNT_COLUMNS``, the posterior ``p_good`` and ``kept`` for every row of ``documents``.

    Reads only ``doc_id`` and ``text``. The counts are written to the shared folder first, so texts
    are read once. A missing or empty text has zero counts and no votes, and is kept. Repeated rows are
    all judged, and an empty table gives an empty result.
    """
    spark = documents.sparkSession
    path = new_folder(spark, "quality")
    write_table(document_counts(documents), path)
    rules = quality_rules()
    cast = {f"vote_{name}": F.when(rule.bad, -1).when(rule.good, 1).otherwise(0) for name, rule in rules.items()}
    voted = read_written(spark, path).withColumns(cast)
    names = [f"vote_{name}" for name in rules]
    seen = voted.groupBy(*names).count().collect()
    votes = np.array([row[:-1] for row in seen], np.int8).reshape(-1, len(names))
    flaws = np.unique([rule.flaw for rule in rules.values()], return_inverse=True)[1]
    good = fit_votes(votes, np.array([row[-1] for row in seen], float), flaws)
    rows = [(*map(int, cast), float(p)) for cast, p in zip(votes, good, strict=True)]
    posterior = spark.createDataFrame(rows, ", ".join(f"{name} int" for name in names) + ", p_good double")
    judged = voted.join(F.broadcast(posterior), names)
    return judged.select("doc_id", *COUNT_COLUMNS, "p_good", (F.col("p_good") >= threshold).alias("kept"))
