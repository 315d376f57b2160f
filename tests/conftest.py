"""Shared fixtures: a local Spark session, the test-table folder and a small hand-made dataset."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from staylens.sources import CONTACTS_SCHEMA, COUNTRIES_SCHEMA, SEARCHES_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("staylens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the test tables")
    return root


# DuckDB column types and the Spark types the jobs return for them.
SPARK_TYPE_OF = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BOOLEAN": "boolean",
}


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple], list[str]]:
    """Run ``sql`` in DuckDB over the tables of ``folder``.

    Returns the column names, the rows, and the column types as Spark type names.
    """
    con = duckdb.connect()
    for name in ("searches", "contacts", "countries", "listings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    types = [SPARK_TYPE_OF.get(str(t), str(t)) for t in rel.types]
    return list(rel.columns), rel.fetchall(), types


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def at(d: int, hh: int, mm: int, ss: int) -> dt.datetime:
    return dt.datetime(2024, 1, d, hh, mm, ss)


# A hand-made dataset whose answers were worked out by hand. Countries by code; room types
# E, P, S stand for the three plain filter values.
ROOMS = {"E": "Entire home/apt", "P": "Private room", "S": "Shared room", None: None}
GOLDEN_COUNTRIES = [
    ("US", "United States"),
    ("IE", "Ireland"),
    ("GB", "United Kingdom"),
    ("FR", "France"),
    ("DE", "Germany"),
    ("IN", "India"),
    ("JP", "Japan"),
]
# (user, search day, lead days or None, nights, country code, room type)
GOLDEN_SEARCHES = [
    ("a", 10, 10, 2, "US", "E"),
    ("a", 10, 10, 2, "US", "E"),
    ("a", 12, 0, 0, "US", None),
    ("b", 10, 3, 31, "US", None),
    ("b", 11, 5, 30, "US", "P"),
    ("b", 12, 7, 61, "US", "S"),
    ("c", 10, 1, 2, "IE", "P"),
    ("c", 11, 2, 3, "IE", "P"),
    ("d", 10, 20, None, "FR", None),
    ("e", 10, 30, 360, "GB", "E"),
    ("f", 10, 4, 10, "DE", "E"),
    ("g", 10, 6, 361, "IN", "S"),
    ("h", 10, -1, 1, "US", "E"),
    ("h", 10, None, None, "US", None),
    ("i", 10, 5, 4, "ZZ", "E"),
    ("j", 10, 5, 4, None, "E"),
]
# (guest, contact time)
GOLDEN_CONTACTS = [
    ("a", at(10, 10, 0, 59)),
    ("a", at(11, 23, 59, 0)),
    ("c", at(9, 12, 0, 0)),
    ("g", at(10, 0, 0, 0)),
    ("g", at(10, 0, 0, 0)),
    ("g", at(12, 8, 0, 0)),
    ("z", at(10, 9, 0, 0)),
]


@pytest.fixture(scope="session")
def golden(spark):
    """The hand-made tables as (searches, contacts, countries) DataFrames."""
    searches = [
        (
            day(ds), user, None if lead is None else day(ds) + dt.timedelta(days=lead), None, None, nights,
            None, None, code, None, None, ROOMS[room], None,
        )
        for user, ds, lead, nights, code, room in GOLDEN_SEARCHES
    ]
    contacts = [
        (guest, "h1", "l1", ts, None, None, None, None, None, None, None)
        for guest, ts in GOLDEN_CONTACTS
    ]
    return (
        spark.createDataFrame(searches, SEARCHES_SCHEMA),
        spark.createDataFrame(contacts, CONTACTS_SCHEMA),
        spark.createDataFrame(GOLDEN_COUNTRIES, COUNTRIES_SCHEMA),
    )
