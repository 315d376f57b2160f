"""Weekly counts published as searches arrive, over stops and repeated batches."""

from __future__ import annotations

import datetime as dt
import tempfile
from staylens.sources import COUNTRIES_SCHEMA, SEARCHES_SCHEMA
from staylens.streaming.weeks import TABLES, read_done, run_weekly_counts, weekly_counts, write_weeks


def found(rows):
    return sorted(tuple(row) for row in rows.collect())


def test_late_searches_are_set_aside(spark):
    work = tempfile.mkdtemp(prefix="staylens-weeks-test-")
    countries = spark.createDataFrame([("IE", "Ireland")], COUNTRIES_SCHEMA)
    first, second, third = dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 1, 15)

    def searches(*days):
        rows = [(day, "u", day, None, 1, None, None, None, "IE", None, None, None, None) for day in days]
        return spark.createDataFrame(rows, SEARCHES_SCHEMA)

    def arrive(*days):
        searches(*days).coalesce(1).write.mode("append").parquet(f"{work}/in")
        run_weekly_counts(spark, f"{work}/in", countries, f"{work}/out", f"{work}/progress", max_files_per_batch=1)

    arrive(first, dt.date(2024, 1, 7), dt.date(2024, 1, 14))
    assert found(read_done(spark, f"{work}/out", "published")) == []
    # The search that ends the wait comes with one for the week itself, which is still in time.
    arrive(first, third)
    assert found(read_done(spark, f"{work}/out", "published")) == [("Ireland", first, 3)]
    arrive(first, second)
    assert found(read_done(spark, f"{work}/out", "published")) == [("Ireland", first, 3)]
    assert [row.ds for row in read_done(spark, f"{work}/out", "late").collect()] == [first]
    counts = [("Ireland", first, 4, 1), ("Ireland", second, 2, 0), ("Ireland", third, 1, 0)]
    assert found(weekly_counts(spark, f"{work}/out")) == counts

    # A batch that comes again adds nothing, nor does one that stopped before it was done.
    write_weeks(countries, f"{work}/out")(searches(first, third), 1)
    spark.createDataFrame([("Ireland", first, 9)], TABLES["arrived"]).write.parquet(f"{work}/out/arrived/batch=3/attempt=stopped")
    assert found(weekly_counts(spark, f"{work}/out")) == counts
    arrive(dt.date(2024, 1, 22))
    assert found(read_done(spark, f"{work}/out", "published")) == [("Ireland", first, 3), ("Ireland", second, 2)]
