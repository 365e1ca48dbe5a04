"""One row per trip id, and the uniqueness report on the source key.

Duplicates are removed with a grouped `max` over a struct whose field order is
the precedence (latest start first, then the greatest remaining columns).
Unlike `row_number()` over a window, this aggregate combines map-side, so a
trip id that repeats millions of times is reduced in every scan task before
the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Precedence among rows sharing a trip id: latest start, then greatest values
# in this order (text compared by code point, which is UTF-8 byte order).
DEDUPE_ORDER = [
    "start_time", "duration", "end_time", "start_station_id", "end_station_id",
    "bike_id", "user_type", "model", "start_station_name", "end_station_name",
]

TRIP_COLUMNS = [
    "trip_id", "duration", "start_station_id", "start_time", "start_station_name",
    "end_station_id", "end_time", "end_station_name", "bike_id", "user_type", "model",
]


def dedupe_trips(trips: DataFrame, key: str = "trip_id", order: list[str] | None = None,
                 priority: list[str] | None = None, through: str | None = None) -> DataFrame:
    """Keep one typed row per `key`, the greatest by `priority` then `order`.

    `priority` columns (e.g. the source file of a streamed batch) take
    precedence over the standard order. Rows equal in every ordered column are
    one row; columns outside the order (such as source_file) are dropped.

    `through` names the last ordered column that the caller reads. Later ones
    cannot change which values win before them, so they are neither compared
    nor shuffled and are left out of the result.
    """
    order = [c for c in (order or DEDUPE_ORDER) if c in trips.columns]
    if through:
        order = order[:order.index(through) + 1]
    priority = priority or []
    fields = priority + order
    if len(fields) == 1:
        return trips.groupBy(key).agg(F.max(fields[0]).alias(fields[0]))
    best = trips.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("_best"))
    out_cols = [key] + [c for c in TRIP_COLUMNS if c != key and c in order]
    return best.select(*[
        F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in out_cols
    ])


def repeated_trip_ids(trips: DataFrame, key: str = "trip_id") -> DataFrame:
    """Trip ids found in more than one cleaned row.

    copies: rows; versions: distinct rows ignoring source_file; files: distinct
    source files. Ids found once do not appear. They are left out first, by a count
    that shuffles ids alone, because counting distinct rows copies every row.
    """
    value_cols = [c for c in trips.columns if c not in (key, "source_file")]
    repeated = trips.groupBy(F.col(key).alias("_repeated")).count().filter(F.col("count") > 1).select("_repeated")
    return (
        trips.join(repeated, F.col(key).eqNullSafe(F.col("_repeated")), "left_semi")
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*value_cols)).alias("versions"),
            F.count_distinct("source_file").alias("files"),
        )
        .select(key, F.col("copies").cast("long"), F.col("versions").cast("long"), F.col("files").cast("long"))
    )


# Reference SQL (DuckDB) for tests; bodies follow tripstar/plans/star_reference.sql.
DEDUPE_TRIPS_SQL = "SELECT * FROM trips"

REPEATED_TRIP_IDS_SQL = """
SELECT trip_id, count(*) AS copies,
       count(DISTINCT (duration, start_station_id, start_time, start_station_name, end_station_id,
                       end_time, end_station_name, bike_id, user_type, model)) AS versions,
       count(DISTINCT source_file) AS files
FROM cleaned GROUP BY trip_id HAVING count(*) > 1
"""
