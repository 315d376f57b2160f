"""Declared schemas of the input tables and their readers."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEARCHES_SCHEMA = T.StructType(
    [
        T.StructField("ds", T.DateType()),
        T.StructField("id_user", T.StringType()),
        T.StructField("ds_checkin", T.DateType()),
        T.StructField("ds_checkout", T.DateType()),
        T.StructField("n_searches", T.IntegerType()),
        T.StructField("n_nights", T.IntegerType()),
        T.StructField("n_guests_min", T.IntegerType()),
        T.StructField("n_guests_max", T.IntegerType()),
        T.StructField("origin_country", T.StringType()),
        T.StructField("filter_price_min", T.DoubleType()),
        T.StructField("filter_price_max", T.DoubleType()),
        T.StructField("filter_room_types_corrected", T.StringType()),
        T.StructField("filter_neighborhoods", T.StringType()),
    ]
)

CONTACTS_SCHEMA = T.StructType(
    [
        T.StructField("id_guest", T.StringType()),
        T.StructField("id_host", T.StringType()),
        T.StructField("id_listing", T.StringType()),
        T.StructField("ts_contact_at", T.TimestampNTZType()),
        T.StructField("ts_reply_at", T.TimestampNTZType()),
        T.StructField("ts_accepted_at", T.TimestampNTZType()),
        T.StructField("ts_booking_at", T.TimestampNTZType()),
        T.StructField("ds_checkin", T.DateType()),
        T.StructField("ds_checkout", T.DateType()),
        T.StructField("n_guests", T.IntegerType()),
        T.StructField("n_messages", T.IntegerType()),
    ]
)

COUNTRIES_SCHEMA = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("name", T.StringType())]
)

LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("id_listing", T.StringType()),
        T.StructField("id_host", T.StringType()),
        T.StructField("neighborhood", T.StringType()),
        T.StructField("nightly_price", T.DoubleType()),
    ]
)

# Columns added to searches by enrichment: lead time, two stay spans and the stay bucket.
SEARCH_DERIVED = ("estimated_time", "checkout_minus_ds", "checkout_minus_checkin", "months_to_rent")
# Columns added to contacts by enrichment: reply delay and days from contact to check-in.
CONTACT_DERIVED = ("minutes_to_reply", "days_to_checkin")

ENRICHED_SEARCH_COLUMNS = tuple(SEARCHES_SCHEMA.fieldNames()) + SEARCH_DERIVED
ENRICHED_CONTACT_COLUMNS = tuple(CONTACTS_SCHEMA.fieldNames()) + CONTACT_DERIVED


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read table ``name`` from ``folder``, with ``schema`` when given (no inference)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_catalog_table(
    spark: SparkSession, name: str, schema: T.StructType, database: str | None = None
) -> DataFrame:
    """Table ``name`` (in ``database``, if given) from the session catalog, as ``schema``.

    The declared columns are selected in order; a missing column or one of another type fails
    here rather than later in a report.
    """
    table = spark.table(name if database is None else f"{database}.{name}")
    present = {f.name: f.dataType for f in table.schema.fields}
    for field in schema.fields:
        if field.name not in present:
            raise ValueError(f"{name} lacks column {field.name}")
        if present[field.name] != field.dataType:
            raise ValueError(
                f"{name}.{field.name} is {present[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return table.select(*schema.fieldNames())


def read_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Raw searches with the declared 13-column schema."""
    return read_table(spark, folder, "searches", SEARCHES_SCHEMA)


def read_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw contacts with the declared 11-column schema."""
    return read_table(spark, folder, "contacts", CONTACTS_SCHEMA)


def read_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The country lookup: two-letter ``code`` and English ``name``."""
    return read_table(spark, folder, "countries", COUNTRIES_SCHEMA)


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The hosts' listings with their neighbourhood and nightly price."""
    return read_table(spark, folder, "listings", LISTINGS_SCHEMA)


def add_columns(df: DataFrame, columns: dict[str, T.DataType | str]) -> DataFrame:
    """Widen ``df`` with typed columns that are null in every existing row."""
    return df.withColumns({name: F.lit(None).cast(kind) for name, kind in columns.items()})


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder to watch and file-name filter for a streamed table at ``path``.

    A table stored as a single file is watched through its folder with a filter on its name;
    a table stored as a folder is watched whole. The path's own file system says
    which it is, so both work on any storage that Spark reads.
    """
    path = path.rstrip("/")
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if system.exists(place) and system.getFileStatus(place).isFile():
        return path.rpartition("/")[0], place.getName()
    return path, None
