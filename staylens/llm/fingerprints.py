"""Document fingerprints by consistent weighted sampling, from built-in functions alone.

A text is a bag of words, each weighing as often as it occurs. For each of the fingerprint's
samples every word draws, from a hash of itself, two gamma variates and a uniform one; they place
its weight on a random grid, and the word that comes out lowest is the sample, together with its
place on the grid. Two texts agree on a sample with a probability equal to their generalised
Jaccard similarity: common weight over joint weight. So the share of samples that agree
estimates it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.sources.storage import new_folder, read_written, write_table

SAMPLES = 48
SPACE = r"[\x20\x09-\x0D]"
#: Gamma variates are drawn from so many equally likely values.
LEVELS = 1024
#: Stands for a missing id, below all others.
NO_ID = -(1 << 63)
#: Hexadecimal digits that a fingerprint keeps of each sample.
DIGITS = 4


def gamma_quantiles(levels: int = LEVELS) -> list[float]:
    """The middles of equally likely slices of the gamma distribution of shape 2 and scale 1."""
    values, x = [], 0.01
    for level in range(levels):
        p = (level + 0.5) / levels
        low, high = x, 60.0
        for _ in range(60):
            x = (low + high) / 2
            low, high = (x, high) if 1 - (1 + x) * math.exp(-x) < p else (low, x)
        values.append(x)
    return values


def _table(values: list[float]) -> Column:
    """A constant array; the optimiser turns the text into numbers once."""
    return F.split(F.lit(",".join(f"{value:.9g}" for value in values)), ",").cast("array<double>")


def bags_of_words(texts: DataFrame, keys: list[str], versions: list[str]) -> DataFrame:
    """How often each word, by its hash ``term``, occurs in each of the text columns ``versions``.

    Each row of ``texts`` has ``keys`` of its own. Its words are counted within the row, so a task holds
    the words of one text at a time; grouping them would hold those of all its texts at once.
    """
    words = {name: F.array_remove(F.split(F.coalesce(name, F.lit("")), SPACE), "") for name in versions}
    hashed = texts.select(*keys, *(F.transform(found, lambda word: F.xxhash64(word)).alias(name) for name, found in words.items()))
    # Sorted together with every term once, a version's words form one run for each term, in the order of the terms.
    termed = hashed.withColumn("terms", F.sort_array(F.array_distinct(F.concat(*versions))))
    runs = termed.withColumns({name: F.sort_array(F.concat("terms", name)) for name in versions})
    ends = runs.withColumns({
        name: F.array_compact(F.transform(name, lambda term, at: F.when(~term.eqNullSafe(F.get(name, at + 1)), at))) for name in versions
    })
    counts = ends.withColumns({
        name: F.transform(name, lambda end, at: end - F.coalesce(F.get(name, at - 1), F.lit(-1)) - 1) for name in versions
    })
    return counts.select(*keys, F.inline(F.arrays_zip("terms", *versions)).alias("term", *versions))


def fingerprints(texts: DataFrame, keys: list[str], versions: list[str], samples: int = SAMPLES) -> DataFrame:
    """``keys`` and a fingerprint for each of the text columns ``versions``, under the same names.

    A text without words has no fingerprint (null); with none in any version there is no row. Adds
    no shuffle to texts dealt out by their keys. A word that weighs the same in several versions is
    drawn once for all of them.
    """
    gammas = gamma_quantiles()
    scales, log_starts = _table(gammas), _table([math.log(value) for value in gammas])
    weights = F.array_distinct(F.filter(F.array(*versions), lambda weight: weight > 0))
    weighted = bags_of_words(texts, keys, versions).withColumn("weight", F.explode(weights))
    here = [(F.col(name) == F.col("weight")).alias(f"in_{name}") for name in versions]
    rows = weighted.select(*keys, "term", F.log(F.col("weight").cast("double")).alias("log_weight"), *here)
    drawn = rows.withColumn("sample", F.explode(F.sequence(F.lit(0), F.lit(samples - 1)))).withColumn("draw", F.xxhash64("term", "sample"))
    drawn = drawn.withColumns({
        "scale": F.get(scales, F.shiftrightunsigned("draw", 54).cast("int")),
        "log_start": F.get(log_starts, F.shiftrightunsigned("draw", 44).bitwiseAND(F.lit(LEVELS - 1)).cast("int")),
        "shift": F.col("draw").bitwiseAND(F.lit((1 << 40) - 1)) / float(1 << 40),
    }).withColumn("step", F.floor(F.col("log_weight") / F.col("scale") + F.col("shift")))
    # The upper half of each value orders the words; the lower half is the word with its place.
    height = (F.col("log_start") - F.col("scale") * (F.col("step") - F.col("shift") + 1.0) + 80.0) * float(1 << 23)
    place = F.col("term").bitwiseXOR(F.col("step") * 40503).bitwiseAND(F.lit((1 << 32) - 1))
    ordered = drawn.withColumn("value", F.shiftleft(height.cast("long"), 32).bitwiseOR(place))
    lowest = ordered.groupBy(*keys, "sample").agg(*(F.min(F.when(F.col(f"in_{name}"), F.col("value"))).alias(name) for name in versions))
    digits = [F.struct("sample", F.right(F.hex(name), F.lit(DIGITS)).alias("digits")) for name in versions]
    joined = [
        F.nullif(F.array_join(F.array_sort(F.collect_list(part))["digits"], ""), F.lit("")).alias(name)
        for part, name in zip(digits, versions, strict=True)
    ]
    return lowest.groupBy(*keys).agg(*joined)


def likeness(one: Column, other: Column) -> Column:
    """Share of samples on which two fingerprints agree; two of texts without words are alike."""
    places = F.sequence(F.lit(1), F.length(one), F.lit(DIGITS))
    same = F.filter(places, lambda at: F.substring(one, at, DIGITS) == F.substring(other, at, DIGITS))
    return F.when((one == "") | (other == ""), (one == other).cast("double")).otherwise(F.size(same) * float(DIGITS) / F.length(one))


def following(rows: DataFrame) -> DataFrame:
    """Each row of ``id`` and ``hash`` with the ``next_id`` and ``next_hash`` after it, in a ring.

    Rows go by descending id. They are sorted in parts, and only the parts' sizes are brought
    together to number them all.
    """
    path = new_folder(rows.sparkSession, "order")
    order = [F.desc("id"), F.desc("hash")]
    numbered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    write_table(numbered, path)
    placed = read_written(rows.sparkSession, path).withColumn("part", F.shiftright("place", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"), F.sum("count").over(Window.partitionBy()).alias("total")
    )
    ranked = placed.join(parts, "part").withColumn("rank", F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)))
    after = ranked.select(F.col("id").alias("next_id"), F.col("hash").alias("next_hash"), F.col("rank").alias("next_rank"))
    return ranked.join(after, F.col("next_rank") == (F.col("rank") + 1) % F.col("total")).drop("place", "part", "start", "total", "rank", "next_rank")


def ring_of_texts(texts: DataFrame) -> DataFrame:
    """Every different ``id`` and ``hash`` of ``texts``, without the text, written to the shared folder.

    With its number of ``copies``, the characters that an edit ``cut``s, and the next row's ``next_id``
    and ``next_hash``.
    """
    path = new_folder(texts.sparkSession, "links")
    cut = F.floor(F.length("text") / 3).cast("int").alias("cut")
    write_table(following(texts.groupBy("id", "hash", cut).agg(F.count("*").alias("copies"))), path)
    return read_written(texts.sparkSession, path)


def with_edited_text(texts: DataFrame, ring: DataFrame) -> DataFrame:
    """``id``, ``hash``, ``text`` and ``edited`` text: the last third replaced by the next text's start.

    Texts are dealt out by id and hash, and only the part that the edit takes is sent on. Whatever
    else belongs to a row stays in ``ring``: every use of the texts then asks for the same columns,
    and Spark deals them out once for all.
    """
    rows = texts.groupBy("id", "hash").agg(F.first("text").alias("text"))
    takers = ring.select(F.col("id").alias("to_id"), F.col("hash").alias("to_hash"), "cut", F.col("next_id").alias("id"), F.col("next_hash").alias("hash"))
    parts = rows.join(takers, ["id", "hash"]).select(
        F.substring("text", F.lit(1), F.col("cut")).alias("part"), "cut", F.col("to_id").alias("id"), F.col("to_hash").alias("hash")
    )
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - F.col("cut")), F.col("part")).alias("edited")
    return rows.join(parts, ["id", "hash"]).select("id", "hash", "text", edited)


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited copy, and say how alike these and the next text are.

    Reads only ``doc_id`` and ``text``; a missing text is empty, and a missing id comes last. The
    next document has the next smaller id, and the first follows the last. Repeated rows count as
    one in that order and give equal rows.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    ring = ring_of_texts(texts)
    both = with_edited_text(texts, ring)
    prints = fingerprints(both, ["id", "hash"], ["text", "edited"])
    prints = prints.withColumnsRenamed({"text": "fingerprint", "edited": "edited_fingerprint"})
    described = both.select("id", "hash", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    every = described.join(prints, ["id", "hash"], "left").fillna("", ["fingerprint", "edited_fingerprint"])
    path = new_folder(spark, "fingerprints")
    write_table(every.join(ring.drop("cut"), ["id", "hash"]), path)
    done = read_written(spark, path)
    after = done.select(F.col("id").alias("next_id"), F.col("hash").alias("next_hash"), F.col("fingerprint").alias("next_fingerprint"))
    each = done.join(after, ["next_id", "next_hash"]).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return each.select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
