"""How likely each recent guest is to inquire soon.

A guest is described by what they did up to a day. What guests did in the two weeks after an earlier day
is known, so a logistic regression learns from them, and is then asked about the guests of the day itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Days that count as recent, and days ahead for which a chance is given.
DAYS = 14
FEATURES = ("recent", "searches", "inquiries")


def _each_day(days: list[dt.date]) -> Column:
    return F.explode(F.array(*map(F.lit, days))).alias("as_of")


def guest_activity(searches: DataFrame, contacts: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per day of ``days`` and guest who searched in the two weeks up to it, what they did until then.

    ``recent`` counts the searches of these two weeks, each by the days for which it is still recent, since
    an inquiry mostly comes within two weeks of a search. ``searches`` and ``inquiries`` count all up to the
    day. All three are logarithms of one more than the count. ``inquired`` tells whether the guest inquired in the two
    weeks after the day. Both tables are folded to one row per day and guest before they meet.
    """
    searched, sent = searches.select("id_user", "ds", _each_day(days)), contacts.select(
        F.col("id_guest").alias("id_user"), F.to_date("ts_contact_at").alias("ds"), _each_day(days)
    )
    ago = F.datediff("as_of", "ds")
    left = F.greatest(F.lit(DAYS) - ago, F.lit(0))
    guests = searched.where(ago >= 0).groupBy("as_of", "id_user").agg(F.sum(left).alias("recent"), F.count("ds").alias("searches"))
    inquirers = sent.where(ago >= -DAYS).groupBy("as_of", "id_user").agg(F.count_if(ago >= 0).alias("inquiries"), (F.min(ago) < 0).alias("inquired"))
    known = guests.where("recent > 0").join(inquirers, ["as_of", "id_user"], "left").fillna(0, "inquiries").fillna(False, "inquired")
    return known.select("as_of", "id_user", "inquired", *(F.log1p(name).alias(name) for name in FEATURES))


def fitted_chance(activity: DataFrame) -> Column:
    """The chance of an inquiry by the three counts, fitted on the guests of ``activity``.

    Where there is nothing to tell apart, it is the share of guests who inquired, or one half without any guest.
    """
    kinds = [row["inquired"] for row in activity.select("inquired").distinct().collect()]
    if len(kinds) < 2:
        return F.lit(float(kinds[0]) if kinds else 0.5)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(activity.withColumn("label", F.col("inquired").cast("double")))
    model = LogisticRegression(regParam=1e-4).fit(vectors)
    score = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients, strict=True):
        score += F.col(name) * float(weight)
    return 1 / (1 + F.exp(-score))


def inquiry_chances(activity: DataFrame, last_day: dt.date) -> DataFrame:
    """The chance that each guest inquires in the two weeks after ``last_day``, and after two weeks before it.

    For the earlier day ``inquired`` tells what came of it. ``activity`` describes the guests of both days and of two weeks
    before them (see ``guest_activity``); each day's chances are learnt from the guests two weeks before it alone.
    """
    step = dt.timedelta(DAYS)

    def judged(day: dt.date, inquired: Column) -> DataFrame:
        chance = fitted_chance(activity.where(F.col("as_of") == day - step))
        return activity.where(F.col("as_of") == day).select("as_of", "id_user", inquired.alias("inquired"), chance.alias("chance"))

    return judged(last_day - step, F.col("inquired")).unionByName(judged(last_day, F.lit(None).cast("boolean")))
