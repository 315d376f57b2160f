"""Rules for web addresses, and the trees that judge what no rule decides."""

from __future__ import annotations

from pyspark.sql import functions as F

from staylens.llm.urls import Rule, judge_urls, labelled_urls, train_model, url_host, url_path

RULES = [Rule("net", "/", "block"), Rule("b.net", "/en/", "allow"), Rule("org", "/x", "block")]
#: Made-up addresses, each with its host, path and fitting rule.
ADDRESSES = [
    ("https://A.b.NET/en/Page?q=1#top", "a.b.net", "/en/Page", "b.net/en/"),
    ("http://b.net/EN/", "b.net", "/EN/", "net/"),
    ("http://b.net", "b.net", "", None),
    ("http://notb.net/en/", "notb.net", "/en/", "net/"),
    ("a\nb://c.org/x\ny?z", "c.org", "/x\ny", "org/x"),
    ("x://y.org?u=://net/", "y.org", "", None),
    ("net/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def test_rules_decide_first(spark):
    rows = [(at % 7, url, "clash", "clash") for at, (url, *_) in enumerate(ADDRESSES)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, suffix string")
    judged = judge_urls(pages, RULES)
    verdicts = {f"{rule.host}{rule.path}": rule.verdict for rule in RULES}
    found = sorted((row.page_id, row.host, row.path, row.rule or "") for row in judged.collect())
    assert found == sorted((at % 7, host, path, rule or "") for at, (_, host, path, rule) in enumerate(ADDRESSES))
    assert all(row.verdict == verdicts.get(row.rule, row.verdict) in ("allow", "block") for row in judged.collect())
    assert judge_urls(pages.limit(0), []).count() == 0


def test_unseen_addresses_are_mostly_told_apart(spark):
    labelled = labelled_urls(spark).withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(4)))
    right = total = 0
    for fold in range(2):
        model = train_model(labelled.filter(F.col("fold") != fold))
        unseen = labelled.filter(F.col("fold") == fold).withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
        hits = [(row.p_blocked > 0.5) == (row.blocked == 1) for row in model.with_chance(unseen).collect()]
        right, total = right + sum(hits), total + len(hits)
    assert right >= 0.85 * total
