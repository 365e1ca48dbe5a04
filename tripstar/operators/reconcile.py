"""Account for every delivered line after a load, per trip file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.operators.clean import clean_trips, width_violation
from tripstar.operators.dedupe import DEDUPE_ORDER
from tripstar.sources.schemas import TRIP_FIELDS


def reconcile_load(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Lines rejected, dropped, superseded and loaded per `source_file`; the four add up to `lines`.

    A trip of the fact counts for the file that holds the version kept, for the
    first such file by name if several hold it. Superseded are all other clean
    lines: repeats and versions that lost.
    """
    too_wide = width_violation([f for f in TRIP_FIELDS if f in raw.columns]).isNotNull()
    lines = raw.groupBy("source_file").agg(F.count("*").alias("lines"), F.count_if(too_wide).alias("rejected"))
    cleaned = clean_trips(raw)
    clean = cleaned.groupBy("source_file").agg(F.count("*").alias("clean"))
    versions = cleaned.groupBy("trip_id", *DEDUPE_ORDER).agg(F.min("source_file").alias("source_file"))
    kept = versions.groupBy("trip_id").agg(F.max(F.struct(*DEDUPE_ORDER, "source_file")).alias("kept"))
    loaded = (
        kept.join(fact.select(F.col("source_id").alias("trip_id")), "trip_id", "left_semi")
        .groupBy("kept.source_file").agg(F.count("*").alias("loaded"))
    )
    found = lines.join(clean, "source_file", "left").join(loaded, "source_file", "left").na.fill(0)
    return found.select(
        "source_file", "lines", "rejected", (F.col("lines") - F.col("rejected") - F.col("clean")).alias("dropped"),
        (F.col("clean") - F.col("loaded")).alias("superseded"), "loaded")


# Reference SQL (DuckDB) for tests; the body follows tripstar/plans/star_reference.sql.
RECONCILE_LOAD_SQL = """
, kept_lines AS (
    SELECT source_file, row_number() OVER (
        PARTITION BY trip_id
        ORDER BY start_time DESC, duration DESC, end_time DESC, start_station_id DESC, end_station_id DESC,
                 bike_id DESC, user_type DESC, model DESC, start_station_name DESC, end_station_name DESC,
                 source_file) AS rn
    FROM cleaned
),
per_file AS (
    SELECT r.source_file, count(*) AS lines,
           count(*) - (SELECT count(*) FROM within_width w WHERE w.source_file = r.source_file) AS rejected,
           (SELECT count(*) FROM kept_lines k WHERE k.source_file = r.source_file) AS clean,
           (SELECT count(*) FROM kept_lines k WHERE k.source_file = r.source_file AND rn = 1) AS loaded
    FROM ridership r GROUP BY r.source_file
)
SELECT source_file, lines, rejected, lines - rejected - clean, clean - loaded, loaded FROM per_file
"""
