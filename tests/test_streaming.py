"""Streams restarted between arrivals of files: no row lost or doubled, results equal batch."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from staylens import jobs
from staylens.sources import read_contacts, read_countries, read_searches
from staylens.streaming import (
    orders_so_far,
)
from staylens.streaming.orders import EVENT_SCHEMA, fold_events, write_new_orders


@pytest.fixture(scope="module")
def arriving(spark, data_root):
    """The sf0.001 searches and contacts split into file sets that arrive in two waves."""
    folder = f"{data_root}/sf0.001"
    work = tempfile.mkdtemp(prefix="staylens-stream-test-")
    searches = read_searches(spark, folder)
    contacts = read_contacts(spark, folder)
    waves = []
    for wave in (0, 1):
        s_path = f"{work}/wave{wave}/searches"
        c_path = f"{work}/wave{wave}/contacts"
        # Late searches: the second wave holds rows of every day, not only later ones.
        searches.where((F.hash("id_user", "ds") % 2 == 0) == (wave == 0)).repartition(3).write.parquet(s_path)
        contacts.where((F.hash("id_guest", "ts_contact_at") % 2 == 0) == (wave == 0)).repartition(2).write.parquet(c_path)
        waves.append((s_path, c_path))
    return folder, work, waves


def land(spark, src, dest):
    """Make the files of ``src`` arrive in ``dest`` (as new files)."""
    spark.read.parquet(src).write.mode("append").parquet(dest)


def test_stream_jobs_equal_batch_jobs(spark, arriving):
    folder, *_ = arriving
    streamed = jobs.contacts_stream_enrich(spark, folder)
    batch = jobs.contacts_enrich(spark, folder)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


@pytest.mark.parametrize(
    "name", ["searches_stream_enrich", "contacts_stream_enrich", "country_search_counts_stream", "orders_per_country_stream"]
)
def test_named_run_goes_on_where_it_stopped(spark, arriving, name):
    folder, work, waves = arriving
    source = f"{work}/named_{name}"
    read_countries(spark, folder).write.parquet(f"{source}/countries.parquet")
    run = f"{name}-{uuid.uuid4().hex}"
    for searches, contacts in waves:
        land(spark, searches, f"{source}/searches.parquet")
        land(spark, contacts, f"{source}/contacts.parquet")
        streamed = getattr(jobs, name)(spark, source, run=run)
    whole = getattr(jobs, name)(spark, folder)
    assert streamed.exceptAll(whole).count() == 0 and whole.exceptAll(streamed).count() == 0


def test_orders_of_a_repeated_batch_count_once(spark, arriving):
    _, work, _ = arriving
    write = write_new_orders(f"{work}/repeated")
    batch = spark.createDataFrame([("A", 2), ("A", 3), ("B", 1)], "country string, new_orders long")
    for batch_id in (0, 1, 1):
        write(batch, batch_id)
    assert {tuple(r) for r in orders_so_far(spark, f"{work}/repeated").collect()} == {("A", 10), ("B", 2)}


def test_equal_events_leave_their_task_as_one(spark):
    # One made-up user holds a third of all events.
    events = spark.range(30_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 'heavy', concat('u', id)) AS id_user", "if(id % 2 = 0, '5|A|b', '6') AS event"
    )
    folded = events.mapInArrow(fold_events, EVENT_SCHEMA)
    heavy = folded.where("id_user = 'heavy'").collect()
    assert len(heavy) == 6 and sum(int(r.event.split("|")[0]) for r in heavy) == 10_000
    assert folded.count() == 20_006


class _HeldState:
    """Stands in for a group's saved state between calls of the per-user function."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = tuple(value)


def test_per_user_state_matches_brute_force_over_many_batches():
    import random

    import pandas as pd

    from staylens.streaming.orders import _new_pairs

    rng = random.Random(3)
    for _ in range(300):
        # (day number, search country, is a search) rows of one user, split into batches.
        rows = [(rng.randint(-3, 6), rng.choice(["A", "B|b", "C"]), rng.random() < 0.6) for _ in range(rng.randint(1, 25))]
        cuts = sorted(rng.sample(range(len(rows) + 1), min(3, len(rows) + 1)))
        state, streamed = _HeldState(), {}
        for lo, hi in zip([0] + cuts, cuts + [len(rows)]):
            batch = rows[lo:hi]
            if not batch:
                continue
            pdf = pd.DataFrame(
                {
                    "id_user": "u",
                    "event": [f"1|{r[0]}|{r[1]}" if r[2] else f"1|{r[0]}" for r in batch],
                }
            )
            half = rng.randint(0, len(pdf))
            for out in _new_pairs(("u",), iter([pdf.iloc[:half], pdf.iloc[half:]]), state):
                for country, n in zip(out["country"], out["new_orders"]):
                    streamed[country] = streamed.get(country, 0) + int(n)
        expected = {}
        for d, country, is_search in rows:
            if is_search:
                later = sum(1 for d2, _, s2 in rows if not s2 and d2 >= d)
                if later:
                    expected[country] = expected.get(country, 0) + later
        assert streamed == expected


def test_users_of_a_group_are_counted_together_but_never_pair():
    import pandas as pd

    from staylens.streaming.orders import _new_pairs

    state, found = _HeldState(), []
    # Made-up events: the second batch brings a contact of the first user and a search of the second.
    for batch in ([("u", "2|5|A"), ("v", "3|7")], [("u", "1|5"), ("v", "1|7|B"), ("w", "4|1|A")]):
        events = pd.DataFrame(batch, columns=["id_user", "event"])
        found.append({row.country: row.new_orders for out in _new_pairs((0,), iter([events]), state) for row in out.itertuples()})
    assert found == [{}, {"A": 2, "B": 3}]
