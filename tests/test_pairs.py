"""Pair counting and the skew-splitting join, against brute force on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staylens.operators import salted_join


def made_up_rows(seed=7):
    rng = random.Random(seed)
    users = ["hot"] * 40 + [f"u{i}" for i in range(15)] + [None]
    left = [(rng.choice(users), dt.date(2025, 1, rng.randint(1, 12)) if rng.random() > 0.05 else None, rng.choice("XYZ"))
            for _ in range(300)]
    right = [(rng.choice(users + ["never"]), dt.date(2025, 1, rng.randint(1, 12)) if rng.random() > 0.05 else None)
             for _ in range(120)]
    return left, right


def brute_force(left, right):
    pairs = Counter()
    for user, day, group in left:
        for other, cday in right:
            if user is not None and user == other and day is not None and cday is not None and cday >= day:
                pairs[group] += 1
    return pairs


def test_salted_join_equals_plain_join(spark):
    left, right = made_up_rows(11)
    ldf = spark.createDataFrame([(u, d, g, i) for i, (u, d, g) in enumerate(left)], "id_user string, ds date, grp string, i int")
    rdf = spark.createDataFrame([(u, d, j) for j, (u, d) in enumerate(right)], "id_user string, cday date, j int")
    later = F.col("cday") >= F.col("ds")
    # A tiny hot share makes several users hot, so their rows are split over many salts.
    salted = salted_join(ldf, rdf, ["id_user"], later, hot_share=0.05, min_rows=1)
    plain = ldf.join(rdf, ["id_user"], "inner").where(later)
    cols = ["id_user", "ds", "grp", "i", "cday", "j"]
    assert Counter(map(tuple, salted.select(cols).collect())) == Counter(map(tuple, plain.select(cols).collect()))
    assert salted.count() == sum(brute_force(left, right).values())


@pytest.mark.parametrize("hot_side", ["left", "right", "both"])
def test_salted_join_splits_hot_keys_of_either_side(spark, hot_side):
    rng = random.Random(7)
    day = lambda: dt.date(2025, 1, rng.randint(1, 20))
    left = [("hot" if hot_side in ("left", "both") and i % 2 else f"u{rng.randint(0, 30)}", day(), i) for i in range(400)]
    right = [("hot" if hot_side in ("right", "both") and j % 2 else f"u{rng.randint(0, 30)}", day(), j) for j in range(400)]
    # The hot user must appear on both sides to pair at all.
    left.append(("hot", dt.date(2025, 1, 1), -1))
    right.append(("hot", dt.date(2025, 1, 20), -1))
    # Exact repeats and a null key.
    left += [left[0], ("u1", None, 999), (None, dt.date(2025, 1, 5), 998)]
    right += [right[0], right[0], (None, dt.date(2025, 1, 5), 997)]
    ldf = spark.createDataFrame(left, "id_user string, ds date, i int")
    rdf = spark.createDataFrame(right, "id_user string, cday date, j int")
    later = F.col("cday") >= F.col("ds")
    salted = salted_join(ldf, rdf, ["id_user"], later, hot_share=0.1, min_rows=1)
    from staylens.operators import hot_keys

    for df, side in ((ldf, "left"), (rdf, "right")):
        found = {r.id_user for r in hot_keys(df, ["id_user"], hot_share=0.1, min_rows=1).collect()}
        assert found == ({"hot"} if hot_side in (side, "both") else set())
    expected = Counter(
        (u, d, i, c, j) for (u, d, i) in left for (v, c, j) in right
        if u is not None and u == v and d is not None and c is not None and c >= d
    )
    got = Counter(map(tuple, salted.select("id_user", "ds", "i", "cday", "j").collect()))
    assert got == expected


def test_identical_rows_of_a_hot_key_reach_all_splits(spark):
    from staylens.operators.skew import spread_rows

    same = spark.range(100_000).select(F.lit("hot").alias("id_user"), F.lit("X").alias("grp"))
    hot = spark.createDataFrame([("hot", 500, 1)], "id_user string, _b int, _o int")
    spread = spread_rows(same, hot, ["id_user"], "_b", "_o").groupBy("_s_b").count()
    sizes = [r["count"] for r in spread.collect()]
    assert len(sizes) == 500 and sum(sizes) == 100_000 and max(sizes) < 400
    single = spark.createDataFrame([("hot", dt.date(2025, 1, 1))], "id_user string, cday date")
    assert salted_join(same, single, ["id_user"], min_rows=200).count() == 100_000
