"""How many searches to expect from each country, day by day.

Single countries are too noisy for a trend of their own, so the model is shared: all searches together
follow a straight line over the days, times a factor for each weekday, and a country keeps the share of them
that it had lately. Everything is fitted on one row per country and day, which the searches are
counted into first.

A forecast for the last four weeks is fitted on the days before them alone, so it can be checked against
what came; the one for the coming four weeks is fitted on all days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days forecast at a time, and days whose searches give a country's share.
AHEAD, SHARE_DAYS = 28, 84


def expected_searches(daily: DataFrame, known_until: dt.date) -> DataFrame:
    """``country``, ``ds`` and ``forecast`` for the ``AHEAD`` days after ``known_until``.

    ``daily`` has ``num_searches`` per ``country`` and ``ds``; later days are not looked at. A country
    without searches in the last ``SHARE_DAYS`` days gets 0. Days without searches count as such.
    """
    end = F.lit(known_until)
    known = daily.where(F.col("ds") <= end)
    totals = known.groupBy("ds").agg(F.sum("num_searches").alias("n"))
    days = totals.agg(F.min("ds").alias("first")).select(F.explode(F.sequence("first", end)).alias("ds"))
    total = days.join(totals, "ds", "left").select("ds", F.dayofweek("ds").alias("weekday"), F.coalesce("n", F.lit(0)).alias("n"))

    mean = total.agg(F.avg("n")).scalar()
    # One average day more for each weekday keeps the factors apart from 0.
    factor = (F.col("searches") + mean) / (F.col("days") + 1) / mean
    weekdays = total.groupBy("weekday").agg(F.sum("n").alias("searches"), F.count("n").alias("days")).select("weekday", factor.alias("factor"))
    level, day = F.col("n") / F.col("factor"), F.datediff("ds", end)
    line = total.join(F.broadcast(weekdays), "weekday").agg(
        F.coalesce(F.regr_slope(level, day), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept(level, day), F.avg(level)).alias("at_end"),
    )

    ahead = F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, AHEAD))).alias("ds")
    coming = line.select("slope", "at_end", ahead).withColumn("weekday", F.dayofweek("ds")).join(weekdays, "weekday", "left")
    expected = (F.col("at_end") + F.col("slope") * F.datediff("ds", end)) * F.coalesce("factor", F.lit(1.0))
    of_all_countries = coming.agg(F.collect_list(F.struct("ds", F.greatest(expected, F.lit(0.0)).alias("n")))).scalar()

    recent = known.where(F.col("ds") > F.date_sub(end, SHARE_DAYS))
    share = F.sum("num_searches") / recent.agg(F.sum("num_searches")).scalar()
    shares = recent.groupBy("country").agg(share.alias("share"))
    each_day = shares.select("country", "share", F.explode(of_all_countries).alias("day"))
    return each_day.select("country", "day.ds", (F.col("day.n") * F.col("share")).alias("forecast"))


def search_forecast_by_country(base: DataFrame, last_day: dt.date) -> DataFrame:
    """Searches and forecasts per country for the four weeks up to ``last_day`` and the four after.

    ``num_searches`` is null for days to come. Forecasts up to ``last_day`` don't depend on what was
    searched in those four weeks.
    """
    daily = base.groupBy("country", "ds").agg(F.count(F.lit(1)).alias("num_searches"))
    first = last_day - dt.timedelta(AHEAD)
    forecasts = expected_searches(daily, first).unionByName(expected_searches(daily, last_day))
    days = F.sequence(F.lit(first + dt.timedelta(1)), F.lit(last_day + dt.timedelta(AHEAD)))
    rows = daily.select("country").distinct().select("country", F.explode(days).alias("ds"))
    filled = rows.join(forecasts, ["country", "ds"], "left").join(daily, ["country", "ds"], "left")
    counted = F.when(F.col("ds") <= F.lit(last_day), F.coalesce("num_searches", F.lit(0).cast("long")))
    return filled.select("country", "ds", counted.alias("num_searches"), F.coalesce("forecast", F.lit(0.0)).alias("forecast"))
