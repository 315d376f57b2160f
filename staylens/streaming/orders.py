"""Order pairs per search country, kept current as searches and contacts both stream in.

An order is a valid search with a known country and a contact by the same user sent on the
search day or later, whichever arrives first and however late. Both streams are stacked and users
are dealt into a fixed number of groups, kept with ``applyInPandasWithState``: a group's state holds
search counts per (user, day, country) and contact counts per (user, day), never raw rows, so even a
user with a large share of all rows keeps few entries. When new rows of a group arrive, the new pairs
are those of all its rows less those of its earlier ones, counted for all its users at once. Each
batch writes one row per country with its new pairs, tagged with the batch's number, so that one
written twice counts once; the result is the sum per country.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from staylens.functions.dates import epoch_day
from staylens.plans.prepare import enrich_searches, search_base
from staylens.sources import CONTACTS_SCHEMA, SEARCHES_SCHEMA
from staylens.streaming.counts import write_batch_counts
from staylens.streaming.enrich import FILES_PER_BATCH, file_stream

# The per-user function runs in Python workers; shipping this module's code with it means
# executors need only pandas and numpy, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An event is one string: a search is "<day>|<country>", a contact is "<day>"; days are numbered
# from 1970-01-01.
EVENT_SCHEMA = "id_user string, event string"
# The counted events of a group of users, as a compressed Arrow table.
STATE_SCHEMA = "events binary"
OUTPUT_SCHEMA = "country string, new_orders long"
# Events a task folds at a time; bounds its memory only.
FOLDED_EVENTS = 200_000
# Groups that users are dealt into. Each costs PySpark about a millisecond a batch, whatever it holds, and a
# batch rewrites the state of the groups it has users of. Saved state depends on it, so it never changes.
USER_GROUPS = 16_384


def order_events(searches_stream: DataFrame, contacts_stream: DataFrame, countries: DataFrame) -> DataFrame:
    """Both streams as one: (user, event), each event a search day and country or a contact day."""
    base = search_base(enrich_searches(searches_stream), countries)
    searches = base.select(
        "id_user",
        F.concat(F.datediff("ds", epoch_day()).cast("string"), F.lit("|"), F.col("country")).alias("event"),
    ).where(F.col("event").isNotNull() & F.col("id_user").isNotNull())
    contact_day = F.datediff(F.to_date("ts_contact_at"), epoch_day())
    contacts = contacts_stream.select(
        F.col("id_guest").alias("id_user"), contact_day.cast("string").alias("event")
    ).where(F.col("event").isNotNull() & F.col("id_user").isNotNull())
    return searches.unionByName(contacts)


def fold_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal events of a user as one, written "<how many>|<event>", before they leave their task.

    A user with a large share of all rows thus sends on few of them.
    """

    def folded(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        counted = pa.Table.from_batches(held).group_by(["id_user", "event"]).aggregate([([], "count_all")])
        events = pc.binary_join_element_wise(counted["count_all"].cast(pa.string()), counted["event"], "|")
        return pa.table({"id_user": counted["id_user"], "event": events}).to_batches()

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= FOLDED_EVENTS:
            yield from folded(held)
            held, size = [], 0
    if held:
        yield from folded(held)


def _parse_events(events: pd.DataFrame) -> pa.Table:
    """Folded events as user, day, country and count; the country is "|<name>", or empty for contacts."""
    parts = pc.extract_regex(pa.array(events["event"], pa.string()), r"(?s)^(?P<count>\d+)\|(?P<day>-?\d+)(?P<country>\|.*)?$")
    count, day, country = (pc.struct_field(parts, name) for name in ("count", "day", "country"))
    users = pa.array(events["id_user"], pa.string())
    return pa.table({"id_user": users, "day": day.cast(pa.int64()), "country": country, "count": count.cast(pa.int64())})


def _sum_equal(events: list[pa.Table]) -> pa.Table:
    """Counted events with equal ones added up."""
    keys = ["id_user", "day", "country"]
    summed = pa.concat_tables(events).group_by(keys).aggregate([("count", "sum")])
    return summed.select([*keys, "count_sum"]).rename_columns([*keys, "count"])


def _orders(events: pa.Table) -> pa.Table:
    """The order pairs of each search entry, with its country."""
    users = events["id_user"].combine_chunks().dictionary_encode().indices.to_numpy()
    is_search = pc.not_equal(events["country"], "").to_numpy()
    counts = events["count"].to_numpy()
    # Each user's days, latest first, and on each day contacts before searches.
    order = np.lexsort((is_search, -events["day"].to_numpy(), users))
    users, is_search, counts = users[order], is_search[order], counts[order]
    contacts = np.where(is_search, 0, counts)
    so_far = np.cumsum(contacts)
    first = np.searchsorted(users, users)
    later = so_far - (so_far - contacts)[first]
    return pa.table({"country": events["country"].take(pa.array(order[is_search])), "new_orders": (counts * later)[is_search]})


def _pack(events: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, events.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(events)
    return sink.getvalue().to_pybytes()


def _new_pairs(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """New order pairs of a group of users, given its new rows and its saved counts.

    Spark hands a large group over in chunks; they are added up as they come, so memory stays
    bounded by the group's distinct users, days and countries, not its rows.
    """
    saved = [pa.ipc.open_stream(bytes(state.get[0])).read_all()] if state.exists else []
    held, size = list(saved), 0
    for batch in batches:
        held.append(_parse_events(batch))
        size += len(batch)
        if size >= FOLDED_EVENTS:
            held, size = [_sum_equal(held)], 0
    events = _sum_equal(held)
    state.update((_pack(events),))

    orders = [_orders(events)]
    for earlier in map(_orders, saved):
        orders.append(earlier.set_column(1, "new_orders", pc.negate(earlier["new_orders"])))
    found = pa.concat_tables(orders).group_by("country").aggregate([("new_orders", "sum")])
    found = found.filter(pc.greater(found["new_orders_sum"], 0))
    if len(found):
        yield pd.DataFrame({"country": [name[1:] for name in found["country"].to_pylist()], "new_orders": found["new_orders_sum"].to_numpy()})


def new_orders_stream(events: DataFrame) -> DataFrame:
    """Streaming (country, new_orders): pairs completed by each micro-batch's new rows."""
    group = F.pmod(F.xxhash64("id_user"), F.lit(USER_GROUPS)).alias("user_group")
    return events.mapInArrow(fold_events, EVENT_SCHEMA).select("*", group).groupBy("user_group").applyInPandasWithState(
        _new_pairs, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def write_new_orders(dest: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer of each batch's new pairs, one row per country.

    They go into one file, so that an attempt is written whole or not at all.
    """
    write_counts = write_batch_counts(dest)

    def write(batch: DataFrame, batch_id: int) -> None:
        per_country = batch.groupBy("country").agg(F.sum("new_orders").alias("new_orders"))
        write_counts(per_country.coalesce(1), batch_id)

    return write


def orders_so_far(spark: SparkSession, dest: str) -> DataFrame:
    """The current result: order pairs per country with at least one.

    A batch redone after a restart was written twice with the same counts; it counts once.
    """
    batches = spark.read.parquet(dest).groupBy("batch_id", "country").agg(F.max("new_orders").alias("new_orders"))
    return (
        batches.groupBy("country")
        .agg(F.sum("new_orders").alias("num_orders"))
        .where(F.col("num_orders") > 0)
    )


def run_orders_per_country(
    spark: SparkSession,
    searches_source: str,
    contacts_source: str,
    countries: DataFrame,
    dest: str,
    checkpoint: str,
    until_caught_up: bool = True,
    max_files_per_batch: int | None = FILES_PER_BATCH,
) -> StreamingQuery:
    """Keep ``dest`` current with new order pairs as searches and contacts arrive."""
    searches = file_stream(spark, searches_source, SEARCHES_SCHEMA, max_files_per_batch)
    contacts = file_stream(spark, contacts_source, CONTACTS_SCHEMA, max_files_per_batch)
    pairs = new_orders_stream(order_events(searches, contacts, countries))
    writer = (
        pairs.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_new_orders(dest))
    )
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
    return query
