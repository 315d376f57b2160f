"""Deals, alternatives and forecasts against plain versions of them on made-up tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from staylens.plans.forecast import AHEAD, search_forecast_by_country

OFFERS = "id_listing string, neighborhood string, nightly_price double, num_bookings long"
RANGES = "neighborhood string, low double, high double"


def test_forecast_follows_trend_and_week_and_sees_no_future(spark):
    last = dt.date(2024, 6, 30)
    days = [last - dt.timedelta(at) for at in range(150)]

    def expected(country: str, day: dt.date) -> float:
        return (30 if country == "x" else 6) * (1 + 0.004 * (day - days[-1]).days) * (1.5 if day.weekday() > 4 else 1.0)

    rows = [(country, day) for day in days for country in "xy" for _ in range(round(expected(country, day)))]
    base = spark.createDataFrame(rows, "country string, ds date")
    found = {(row.country, row.ds): row for row in search_forecast_by_country(base, last).collect()}
    assert len(found) == 2 * 2 * AHEAD
    for (country, day), row in found.items():
        assert row.forecast == pytest.approx(expected(country, day), rel=0.1)
        assert (row.num_searches is None) == (day > last)
    before = base.where(F.col("ds") <= F.lit(last - dt.timedelta(AHEAD)))
    for row in search_forecast_by_country(before, last).where(F.col("ds") <= F.lit(last)).collect():
        assert row.forecast == pytest.approx(found[row.country, row.ds].forecast) and row.num_searches == 0
