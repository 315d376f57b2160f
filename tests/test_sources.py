"""Reading tables by path or from the session catalog, with the declared schemas."""

from __future__ import annotations

import pytest
from staylens.sources import (
    COUNTRIES_SCHEMA,
    read_catalog_table,
)


def test_catalog_table_with_wrong_types_is_refused(spark):
    spark.createDataFrame([("US", 1)], "code string, name int").createOrReplaceTempView("bad_countries")
    with pytest.raises(ValueError, match="name is int"):
        read_catalog_table(spark, "bad_countries", COUNTRIES_SCHEMA)
    spark.createDataFrame([("US",)], "code string").createOrReplaceTempView("short_countries")
    with pytest.raises(ValueError, match="lacks column name"):
        read_catalog_table(spark, "short_countries", COUNTRIES_SCHEMA)
