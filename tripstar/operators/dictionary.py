"""Data dictionary and storage report of a warehouse.

Table entries (ids, descriptions, creation and last-change times) are kept
in the warehouse's `metadata_table`, stamped once per batch by the load
jobs. Column entries are derived from the schemas the tables are actually
stored with. The storage report counts rows, files and bytes per table and
partition from the scan's file metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.plans.warehouse import PARTITIONED, STAR_TABLES, Warehouse

COLUMN_DESCRIPTIONS = {
    "time_id": "Minute key YYYYMMDDHHMI.",
    "ts": "The wall-clock minute.",
    "year": "Calendar year.",
    "quarter": "Quarter of the year, 1 to 4.",
    "month": "Month of the year, 1 to 12.",
    "day": "Day of the month.",
    "week": "ISO 8601 week number, beside the calendar year.",
    "weekday": "Day of the week, Sunday 1 to Saturday 7.",
    "hour": "Hour of the day, 0 to 23.",
    "minute": "Minute of the hour, 0 to 59.",
    "station_id": "Station number as the operator publishes it.",
    "station_name": "Latest real name seen for the station, or UNKNOWN.",
    "name_real": "Whether the chosen name is a real name (rank, first part).",
    "name_seen": "Start time of the trip that supplied the name (rank, second part).",
    "name_trip": "Trip id that supplied the name (rank, third part).",
    "bike_id": "Bike number; -1 is the unknown bike.",
    "model": "Model of the bike's latest trip of known model, or UNKNOWN.",
    "model_known": "Whether the chosen model is known (rank, first part).",
    "model_seen": "Start time of the trip that supplied the model (rank, second part).",
    "model_trip": "Trip id that supplied the model (rank, third part).",
    "user_type_id": "Surrogate id of the rider category.",
    "user_type_name": "Rider category, trimmed.",
    "fact_id": "Surrogate id of the trip, stable once given.",
    "source_id": "The operator's trip number.",
    "trip_id": "The operator's trip number.",
    "duration": "Trip duration in whole seconds.",
    "start_time_id": "Minute key of the trip start.",
    "end_time_id": "Minute key of the trip end.",
    "start_station_id": "Station where the trip started.",
    "end_station_id": "Station where the trip ended.",
    "start_year": "Year of the trip start (partition column).",
    "start_month": "Month of the trip start (partition column).",
}


def describe_tables(wh: Warehouse) -> DataFrame:
    """One entry per star table: id, name, description, created and last updated time."""
    meta = wh.read("metadata_table")
    return meta.filter(F.col("table_name").isin(*STAR_TABLES)).select(
        "table_id", "table_name", "table_description", "created_at", "updated_at")


def describe_columns(wh: Warehouse) -> DataFrame:
    """One entry per stored column of each star table, with its Spark SQL type."""
    ids = {r.table_name: r.table_id for r in describe_tables(wh).select("table_name", "table_id").collect()}
    rows = []
    for table in STAR_TABLES:
        schema = wh.spark.read.parquet(wh.path(table)).schema
        for f in schema.fields:
            desc = COLUMN_DESCRIPTIONS.get(f.name, f"Column {f.name} of {table}.")
            rows.append((len(rows) + 1, ids.get(table), table, f.name, f.dataType.simpleString(),
                         "Y" if f.nullable else "N", desc))
    return wh.spark.createDataFrame(
        rows, "column_id int, table_id int, table_name string, column_name string, data_type string, "
              "nullable string, column_description string")


def table_freshness(wh: Warehouse) -> DataFrame:
    """When a batch last inserted or changed rows, per star table."""
    return describe_tables(wh).select("table_name", "updated_at")


def quarantine_report(wh: Warehouse) -> DataFrame:
    """Rows set aside by the width check, per batch and reason (the first over-long field)."""
    q = wh.read("quarantine")
    return q.groupBy("batch_id", "reason").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def storage_report(wh: Warehouse, tables: list[str] | None = None) -> DataFrame:
    """Rows, data files and megabytes (10^6 bytes) per stored table and partition."""
    parts = []
    for table in tables or STAR_TABLES:
        df = wh.spark.read.parquet(wh.path(table)).select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
        per_file = df.groupBy("file", "size").agg(F.count(F.lit(1)).alias("rows"))
        if table in PARTITIONED:
            part = F.regexp_extract("file", r"/(start_year=[^/]+/start_month=[^/]+)/[^/]+$", 1)
        else:
            part = F.lit("")
        parts.append(per_file.groupBy(F.lit(table).alias("table_name"), part.alias("partition")).agg(
            F.sum("rows").cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("files"),
            (F.sum("size") / 1e6).alias("mb")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
