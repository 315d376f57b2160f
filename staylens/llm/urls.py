"""Allows or blocks web addresses, by rules where one fits and else by how the address looks.

Rules name a host and the start of a path. What no rule decides is left to gradient-boosted trees over
lexical features: lengths, depth, digits, hyphens, entropy, parameters, and how often addresses
under the same top-level suffix were blocked among the labelled ones. Everything runs in Spark's own expressions and its
machine-learning library; no page is read, only its address.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The trees are fitted on at most so many labelled addresses, picked by hash.
MOST_LABELLED = 20_000
TREES, DEPTH = 20, 3
#: Labelled addresses that a suffix's share of blocked ones is pulled towards the overall share by.
SUFFIX_PRIOR = 10
FEATURES = ("host_length", "path_length", "query_length", "depth", "labels", "digits", "hyphens", "entropy", "parameters", "suffix_blocked")


class Rule(NamedTuple):
    """Fits ``host`` and all hosts below it where the path begins with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, the last by text of equally long ones; or null."""
    none = F.lit(None).cast("struct<length: int, rule: string, verdict: string>")
    fits = [
        F.when(
            ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path)),
            F.struct(
                F.lit(len(rule.host + rule.path)).alias("length"),
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in rules
    ]
    return F.array_max(F.array(none, *fits))


def _count(text: Column, pattern: str) -> Column:
    """How many characters of ``text`` match."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _entropy(text: Column) -> Column:
    """Bits per character of ``text``, from how often each character occurs; 0 if empty."""
    letters = F.filter(F.split(text, ""), lambda letter: letter != "")
    shares = F.transform(
        F.array_distinct(letters), lambda letter: F.size(F.filter(letters, lambda other: other == letter)) / F.size(letters)
    )
    return F.aggregate(shares, F.lit(0.0), lambda total, share: total - share * F.log2(share))


def describe_urls(urls: DataFrame) -> DataFrame:
    """``urls`` with the lexical features of ``host``, ``path`` and ``url``, and the host's ``suffix``."""
    query = F.coalesce(F.regexp_extract("url", r"(?s)\?([^#]*)", 1), F.lit(""))
    host, path = F.col("host"), F.col("path")
    whole = F.concat(host, path)
    return urls.withColumns(
        {
            "host_length": F.length(host),
            "path_length": F.length(path),
            "query_length": F.length(query),
            "depth": F.size(F.filter(F.split(path, "/"), lambda part: part != "")),
            "labels": F.size(F.split(host, r"\.")),
            "digits": _count(whole, "[0-9]") / F.greatest(F.length(whole), F.lit(1)),
            "hyphens": _count(host, "-"),
            "entropy": _entropy(host),
            "parameters": F.size(F.filter(F.split(query, "&"), lambda part: part != "")),
            "suffix": F.substring_index(host, ".", -1),
        }
    )


class UrlModel(NamedTuple):
    """Boosted trees and the table of suffixes they rely on."""

    trees: GBTClassificationModel
    suffixes: DataFrame
    blocked: float

    def with_chance(self, urls: DataFrame) -> DataFrame:
        """``urls`` with ``host`` and ``path`` and, as ``p_blocked``, the chance that each is to be blocked."""
        described = describe_urls(urls).join(F.broadcast(self.suffixes), "suffix", "left")
        described = described.withColumn("suffix_blocked", F.coalesce("suffix_blocked", F.lit(self.blocked)))
        judged = self.trees.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(described))
        return judged.select(*urls.columns, vector_to_array("probability")[1].alias("p_blocked"))


def train_model(labelled: DataFrame) -> UrlModel:
    """A model of labelled addresses: ``url`` and ``blocked``, which is 1 or 0.

    Uses at most ``MOST_LABELLED`` different ones; both labels must occur.
    """
    known = labelled.select("url", F.col("blocked").cast("double")).dropna().dropDuplicates(["url"])
    known = known.orderBy(F.xxhash64("url"), "url").limit(MOST_LABELLED)
    parsed = describe_urls(known.select("url", "blocked", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))).cache()
    overall = parsed.agg(F.avg("blocked")).first()[0]
    share = (F.sum("blocked") + SUFFIX_PRIOR * overall) / (F.count("*") + SUFFIX_PRIOR)
    suffixes = parsed.groupBy("suffix").agg(share.alias("suffix_blocked"))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(parsed.join(suffixes, "suffix"))
    trees = GBTClassifier(labelCol="blocked", maxIter=TREES, maxDepth=DEPTH, minInstancesPerNode=3, seed=1).fit(rows)
    parsed.unpersist()
    return UrlModel(trees, suffixes, overall)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The supplied labelled addresses: ``url`` and ``blocked``."""
    text = resources.files(__package__).joinpath("labelled_urls.txt").read_text(encoding="utf-8")
    lines = spark.range(1).select(F.explode(F.split(F.lit(text.strip()), "\n")).alias("line"))
    return lines.select(F.substring_index("line", " ", -1).alias("url"), F.startswith("line", F.lit("block")).cast("double").alias("blocked"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``p_blocked`` of every row.

    Reads only ``page_id`` and ``url``. The longest fitting rule decides, and where none fits the
    model of ``labelled`` addresses (``train_model``), by default those supplied with this package.
    A missing address, or one without ``://``, has an empty host and path and is left to the model.
    Repeated rows are all kept.
    """
    parsed = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    model = train_model(labelled_urls(pages.sparkSession) if labelled is None else labelled)
    judged = model.with_chance(parsed).withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    by_looks = F.when(F.col("p_blocked") > 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", by_looks).alias("verdict"), "p_blocked")
