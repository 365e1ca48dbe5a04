"""Warehouse summaries over the star (stored like materialized views).

Every summary stores additive measures (`trip_count`, `total_duration`) so it
can be rolled up and refreshed incrementally; means are derived on read with
exact integer rounding. Time always means the start minute, and only groups
with trips appear.

Aggregation happens before any dimension is joined: the fact is grouped by
its integer keys (map-side combined, so a hot station or hour is reduced in
the scan tasks), and names are attached to the small grouped result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripstar.functions.measures import rounded_mean
from tripstar.functions.timekeys import hour_key_parts
from tripstar.plans.star import Star, trips_in, with_user_type_id, with_user_type_name

TIME_GRAIN = ["year", "quarter", "month", "day", "week", "weekday", "hour"]
TEMPORAL_GRAIN = ["year", "month", "hour", "quarter", "weekday"]


def hourly_totals(fact: DataFrame) -> DataFrame:
    """Trips and total seconds per start hour key (YYYYMMDDHH): the base of the time summaries.

    A fact narrowed to start times has no total seconds.
    """
    measures = [F.count(F.lit(1)).alias("trip_count")]
    if "duration" in fact.columns:
        measures.append(F.sum("duration").cast("long").alias("total_duration"))
    return fact.groupBy((F.col("start_time_id") / 100).cast("long").alias("hour_key")).agg(*measures)


def _with_calendar(hourly: DataFrame) -> DataFrame:
    parts = hour_key_parts(F.col("hour_key"))
    return hourly.select(*[parts[c].alias(c) for c in TIME_GRAIN], *hourly.columns[1:])


def time_totals(star: Star) -> DataFrame:
    """Per hour of each day: calendar attributes, trip_count and total_duration."""
    return _with_calendar(hourly_totals(star.fact))


def time_trip(star: Star) -> DataFrame:
    """Trip counts per hour of each calendar day, with quarter, ISO week and weekday."""
    return time_totals(star).select(*TIME_GRAIN, "trip_count")


def time_duration(star: Star) -> DataFrame:
    """Mean duration per hour of each calendar day, 2 decimals, exact."""
    return time_totals(star).select(
        *TIME_GRAIN, rounded_mean(F.col("total_duration"), F.col("trip_count"), 2).alias("avg_duration"))


def station_names(star: Star, prefix: str = "") -> DataFrame:
    return star.dim_station.select(
        F.col("station_id").alias(f"{prefix}station_id"),
        F.col("station_name").alias(f"{prefix}station_name"),
    )


def station_trip(star: Star) -> DataFrame:
    """Trips started and ended per station; a round trip adds 1 to each.

    Each fact row becomes two (its start and its end) with a count each, so a
    single grouped sum gives both counts: no OR-join, no nested loop.
    """
    n, none = trips_in(star.fact).cast("long"), F.lit(0).cast("long")
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), n.alias("s"), none.alias("e")),
        F.struct(F.col("end_station_id").alias("station_id"), none.alias("s"), n.alias("e")),
    )
    counts = star.fact.select(F.inline(ends)).groupBy("station_id").agg(
        F.sum("s").cast("long").alias("trips_started"),
        F.sum("e").cast("long").alias("trips_ended"),
    )
    return counts.join(station_names(star), "station_id").select(
        "station_id", "station_name", "trips_started", "trips_ended")


def route_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("start_station_id", "end_station_id").agg(
        F.sum(trips_in(fact)).alias("trip_count"),
        F.sum("duration").cast("long").alias("total_duration"),
    )


def attach_route_names(routes: DataFrame, star: Star) -> DataFrame:
    return (
        routes.join(station_names(star, "start_"), "start_station_id")
        .join(station_names(star, "end_"), "end_station_id")
    )


def station_route(star: Star) -> DataFrame:
    """Trips per directed (start, end) station pair, round trips included, with names."""
    r = attach_route_names(route_totals(star.fact), star)
    return r.select("start_station_id", "start_station_name", "end_station_id", "end_station_name",
                    "trip_count")


def with_mean(totals: DataFrame) -> DataFrame:
    """Add the exact 2-decimal mean duration to additive totals."""
    return totals.withColumn("avg_trip_duration", rounded_mean(F.col("total_duration"), F.col("trip_count"), 2))


def bike_totals(star: Star) -> DataFrame:
    """Trips, total seconds and mean duration per bike, -1 included."""
    return with_mean(star.fact.groupBy("bike_id").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("duration").cast("long").alias("total_duration")))


def bike_trip_duration(star: Star) -> DataFrame:
    """Trip count and exact 2-decimal mean duration per bike, -1 included."""
    return bike_totals(star).select("bike_id", "trip_count", "avg_trip_duration")


def segment_totals(star: Star) -> DataFrame:
    """Trips, total seconds and mean duration per user type and start year.

    On a star fresh from raw rows (no stored ids), the ids are the fresh-load
    numbering, 1, 2, 3 ... in code-point order of the names, assigned on the
    grouped rows: every name that has a trip appears there, so no second pass
    over the trips is needed.
    """
    if "user_type_id" in star.fact.columns:
        keys = ["user_type_id", "user_type_name"]
        f = with_user_type_id(star)
    else:
        keys = ["user_type_name"]
        f = star.fact
    g = f.groupBy(*keys, F.col("start_year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("duration").cast("long").alias("total_duration"))
    if "user_type_id" not in keys:
        # One row per (category, year): a window over grouped rows, not over trips.
        g = g.withColumn("user_type_id", F.dense_rank().over(Window.orderBy("user_type_name")).cast("int"))
    return with_mean(g).select("user_type_id", "user_type_name", "year", "trip_count", "total_duration", "avg_trip_duration")


def user_segmentation(star: Star) -> DataFrame:
    """Trip count and exact 2-decimal mean duration per user type and start year."""
    return segment_totals(star).drop("total_duration")


def temporal_summary(star: Star) -> DataFrame:
    """Trips and total seconds per (year, month, hour, quarter, weekday), rolled up from hours."""
    return roll_up(time_totals(star), TEMPORAL_GRAIN)


def station_summary(star: Star) -> DataFrame:
    """Trips and total seconds per pair of start and end station names.

    Routes are aggregated by id first; ids that share a name then merge in a
    second, small aggregation. Names compare exactly.
    """
    named = attach_route_names(route_totals(star.fact), star)
    return roll_up(named, ["start_station_name", "end_station_name"])


def user_summary(star: Star) -> DataFrame:
    """Trips, total and whole-second mean duration per user type name."""
    f = with_user_type_name(star)
    totals = f.groupBy("user_type_name").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("duration").cast("long").alias("total_duration"))
    return totals.select("user_type_name", "trip_count", "total_duration",
                         rounded_mean(F.col("total_duration"), F.col("trip_count"), 0).alias("avg_duration"))


def roll_up(summary: DataFrame, by: list[str]) -> DataFrame:
    """Re-aggregate an additive summary to a coarser grain (sums of sums, never means of means)."""
    return summary.groupBy(*by).agg(
        F.sum("trip_count").cast("long").alias("trip_count"),
        F.sum("total_duration").cast("long").alias("total_duration"),
    )


def with_whole_second_mean(df: DataFrame) -> DataFrame:
    return df.withColumn("avg_duration", rounded_mean(F.col("total_duration"), F.col("trip_count"), 0))


# The five summaries the warehouse stores and refreshes, by name. Means are stored with their totals.
STORED_SUMMARIES = {
    "time_trip": time_trip,
    "station_trip": station_trip,
    "station_route": station_route,
    "bike_trip_duration": bike_totals,
    "user_segmentation": segment_totals,
}


def summary_members(stored: dict[str, DataFrame]) -> DataFrame:
    """The rows of the five stored summaries in one table, each group named by a text."""
    def text(form: str, *columns: str):
        return F.format_string(form, *columns)

    members = {
        "time_trip": text("%04d%02d%02d%02d", "year", "month", "day", "hour"),
        "station_trip": F.col("station_id").cast("string"),
        "station_route": text("%d/%d", "start_station_id", "end_station_id"),
        "bike_trip_duration": F.col("bike_id").cast("string"),
        "user_segmentation": text("%d/%s", "year", "user_type_name"),
    }
    parts = []
    for name, rows in stored.items():
        def given(column: str, kind: str, rows: DataFrame = rows):
            return (F.col(column) if column in rows.columns else F.lit(None)).cast(kind)

        trips = "trips_started" if name == "station_trip" else "trip_count"
        parts.append(rows.select(
            F.lit(name).alias("summary_name"), members[name].alias("member"),
            given("station_name", "string").alias("station_name"), F.col(trips).alias("trip_count"),
            given("trips_ended", "long").alias("trips_ended"),
            given("avg_trip_duration", "double").alias("avg_trip_duration")))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) for tests; bodies follow tripstar/plans/star_reference.sql.
# Means: (200 * total + n) // (2 * n) / 100 is total / n rounded half up to 2 decimals.
TIME_TRIP_SQL = """
SELECT year, quarter, month, day, week, weekday, hour, count(*) AS trip_count
FROM fact_time GROUP BY ALL
"""

TIME_DURATION_SQL = """
SELECT year, quarter, month, day, week, weekday, hour,
       CAST((200 * sum(duration) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_duration
FROM fact_time GROUP BY ALL
"""

STATION_TRIP_SQL = """
SELECT s.station_id, s.station_name, coalesce(a.n, 0) AS trips_started, coalesce(b.n, 0) AS trips_ended
FROM dim_station s
LEFT JOIN (SELECT start_station_id AS id, count(*) AS n FROM fact GROUP BY 1) a ON a.id = s.station_id
LEFT JOIN (SELECT end_station_id AS id, count(*) AS n FROM fact GROUP BY 1) b ON b.id = s.station_id
"""

STATION_ROUTE_SQL = """
SELECT f.start_station_id, s.station_name AS start_station_name, f.end_station_id,
       e.station_name AS end_station_name, count(*) AS trip_count
FROM fact f JOIN dim_station s ON s.station_id = f.start_station_id
JOIN dim_station e ON e.station_id = f.end_station_id
GROUP BY ALL
"""

BIKE_TRIP_DURATION_SQL = """
SELECT bike_id, count(*) AS trip_count,
       CAST((200 * sum(duration) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_trip_duration
FROM fact GROUP BY bike_id
"""

USER_SEGMENTATION_SQL = """
SELECT user_type_id, user_type_name, start_year AS year, count(*) AS trip_count,
       CAST((200 * sum(duration) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_trip_duration
FROM fact GROUP BY ALL
"""

TEMPORAL_SUMMARY_SQL = """
SELECT year, month, hour, quarter, weekday, count(*) AS trip_count, CAST(sum(duration) AS BIGINT) AS total_duration
FROM fact_time GROUP BY ALL
"""

STATION_SUMMARY_SQL = """
SELECT s.station_name AS start_station_name, e.station_name AS end_station_name,
       count(*) AS trip_count, CAST(sum(f.duration) AS BIGINT) AS total_duration
FROM fact f JOIN dim_station s ON s.station_id = f.start_station_id
JOIN dim_station e ON e.station_id = f.end_station_id
GROUP BY ALL
"""

USER_SUMMARY_SQL = """
SELECT user_type_name, count(*) AS trip_count, CAST(sum(duration) AS BIGINT) AS total_duration,
       CAST((2 * sum(duration) + count(*)) // (2 * count(*)) AS BIGINT) AS avg_duration
FROM fact GROUP BY ALL
"""
