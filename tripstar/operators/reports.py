"""Reports answered from summaries, and the detail queries over the star.

Top-k reports sort by the measure with a unique tie-break and take k rows;
Spark plans `orderBy(...).limit(k)` as a per-partition top-k followed by a
merge of k rows per partition, so nothing is sorted globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripstar.functions.timekeys import format_minute, key_timestamp, time_key
from tripstar.operators.summaries import roll_up, time_totals, with_whole_second_mean
from tripstar.plans.star import Star


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First k rows by `order` (which must end in a unique tie-break), numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    # The window sees at most k rows.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def preview(df: DataFrame, n: int = 9) -> DataFrame:
    """Any n rows of a table: a quick look at a freshly bound batch."""
    return df.limit(n)


def trips_by_year(time_trip: DataFrame) -> DataFrame:
    """Total trips per start year, ascending."""
    return (
        time_trip.groupBy("year").agg(F.sum("trip_count").cast("long").alias("total_trips"))
        .select(F.col("year").cast("int"), "total_trips").orderBy("year")
    )


def top_routes(station_route: DataFrame, k: int = 10, round_trips: bool = False) -> DataFrame:
    """Busiest routes; by default only between differently named stations."""
    df = station_route
    if not round_trips:
        df = df.filter(F.col("start_station_name") != F.col("end_station_name"))
    out = top_k(df, [F.col("trip_count").desc(), F.col("start_station_id"), F.col("end_station_id")], k)
    return out.select("rank", "start_station_id", "start_station_name", "end_station_id",
                      "end_station_name", "trip_count")


def top_bikes(bike_trip_duration: DataFrame, k: int = 10) -> DataFrame:
    """Most used bikes (the unknown bike included) with their mean duration."""
    out = top_k(bike_trip_duration, [F.col("trip_count").desc(), F.col("bike_id")], k)
    return out.select("rank", "bike_id", "trip_count", "avg_trip_duration")


def segments_by_year(user_segmentation: DataFrame, year: int | None = None) -> DataFrame:
    """User segments per year; with `year`, that year only, busiest first."""
    df = user_segmentation.select("user_type_name", "year", "trip_count", "avg_trip_duration")
    if year is None:
        return df.orderBy("year", "user_type_name")
    return df.filter(F.col("year") == year).orderBy(F.col("trip_count").desc(), "user_type_name")


def profile(temporal_summary: DataFrame, by: str) -> DataFrame:
    """Trips and whole-second mean per `by` (year, month or hour), rolled up exactly."""
    r = with_whole_second_mean(roll_up(temporal_summary, [by]))
    return r.select(F.col(by).cast("int"), "trip_count", "avg_duration").orderBy(by)


def yearly_profile(temporal_summary: DataFrame) -> DataFrame:
    return profile(temporal_summary, "year")


def monthly_profile(temporal_summary: DataFrame) -> DataFrame:
    return profile(temporal_summary, "month")


def hourly_profile(temporal_summary: DataFrame) -> DataFrame:
    return profile(temporal_summary, "hour")


def start_station_profile(station_summary: DataFrame) -> DataFrame:
    """Trips and whole-second mean per start station name, busiest first."""
    r = with_whole_second_mean(roll_up(station_summary, ["start_station_name"]))
    return r.select("start_station_name", "trip_count", "avg_duration").orderBy(
        F.col("trip_count").desc(), "start_station_name")


def user_profile(user_summary: DataFrame) -> DataFrame:
    return user_summary.select("user_type_name", "trip_count", "total_duration", "avg_duration")


def hourly_series(time_trip: DataFrame) -> DataFrame:
    """The stored hourly series in calendar order."""
    return time_trip.select("year", "quarter", "month", "day", "week", "weekday", "hour", "trip_count") \
        .orderBy("year", "month", "day", "hour")


def period_predicate(key_col: str, lo: str, hi: str) -> Column:
    """Half-open [lo, hi) on a YYYYMMDDHHMI key, given as 'YYYY-MM-DD HH:MM' texts."""
    lo_k = time_key(F.lit(lo).cast("timestamp_ntz"))
    hi_k = time_key(F.lit(hi).cast("timestamp_ntz"))
    return (F.col(key_col) >= lo_k) & (F.col(key_col) < hi_k)


def filter_time_range(df: DataFrame, lo: str, hi: str, col: str = "start_time") -> DataFrame:
    """Rows with lo <= col < hi; `col` is a timestamp or a YYYYMMDDHHMI key.

    On a fact partitioned by start year and month, the matching partition
    predicates are added so the scan skips whole months.
    """
    if dict(df.dtypes).get(col, "").startswith("timestamp"):
        lo_ts, hi_ts = F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")
        return df.filter((F.col(col) >= lo_ts) & (F.col(col) < hi_ts))
    out = df.filter(period_predicate(col, lo, hi))
    if {"start_year", "start_month"} <= set(df.columns):
        ym = F.col("start_year") * 100 + F.col("start_month")
        lo_ym = int(lo[:4]) * 100 + int(lo[5:7])
        hi_ym = int(hi[:4]) * 100 + int(hi[5:7])
        out = out.filter((ym >= lo_ym) & (ym <= hi_ym))
    return out


def filter_period(df: DataFrame, year: int, month: int | None = None,
                  year_col: str = "start_year", month_col: str = "start_month") -> DataFrame:
    """Equality on calendar attributes (partition columns on the stored fact)."""
    cond = F.col(year_col) == year
    if month is not None:
        cond = cond & (F.col(month_col) == month)
    return df.filter(cond)


def named_trips(star: Star) -> DataFrame:
    """Every trip of a stored star with the names its dimensions hold; a missing dimension row gives NULL names."""
    stations = star.dim_station.select("station_id", "station_name")
    start, end = (stations.toDF(f"{side}_station_id", f"{side}_station_name") for side in ("start", "end"))
    return (
        star.fact.join(start, "start_station_id", "left").join(end, "end_station_id", "left")
        .join(star.dim_bike.select("bike_id", "model"), "bike_id", "left").join(star.dim_user_type, "user_type_id", "left")
        .select("source_id", "duration", "start_time_id", "end_time_id", "start_station_id", "start_station_name",
                "end_station_id", "end_station_name", "bike_id", "model", "user_type_name")
    )


def hours_against_summary(star: Star, stored: DataFrame) -> DataFrame:
    """Trips and seconds per start hour in the fact, beside the trips that the stored time_trip has for that hour."""
    hour = ["year", "month", "day", "hour"]
    kept = stored.select(*hour, F.col("trip_count").alias("stored_trips"))
    both = time_totals(star).join(kept, hour, "full_outer")
    return both.select(*hour, *[F.coalesce(c, F.lit(0)).cast("long").alias(name) for c, name in (
        ("trip_count", "fact_trips"), ("total_duration", "total_duration"), ("stored_trips", "stored_trips"))])


def trip_details(star: Star, year: int, month: int) -> DataFrame:
    """The trips of one month with readable times, both station names, user type and model.

    Station, bike and user-type names are joined on each trip's own keys
    (start station to the start, end station to the end).
    """
    f = filter_period(star.fact, year, month)
    if "user_type_name" not in f.columns:
        f = f.join(star.dim_user_type.select("user_type_id", "user_type_name"), "user_type_id")
    st = star.dim_station.select("station_id", "station_name")
    out = (
        f.join(st.withColumnsRenamed({"station_id": "start_station_id", "station_name": "start_station_name"}),
               "start_station_id")
        .join(st.withColumnsRenamed({"station_id": "end_station_id", "station_name": "end_station_name"}),
              "end_station_id")
        .join(star.dim_bike.select("bike_id", "model"), "bike_id")
    )
    return out.select(
        F.col("source_id").alias("trip_id"), "duration",
        format_minute(key_timestamp(F.col("start_time_id"))).alias("start_time"),
        format_minute(key_timestamp(F.col("end_time_id"))).alias("end_time"),
        "start_station_name", "end_station_name",
        F.col("user_type_name").alias("user_type"), "model",
        F.col("start_time_id").alias("_start"),
    ).orderBy("_start", "trip_id").drop("_start")


# Reference SQL (DuckDB) for tests; bodies follow tripstar/plans/star_reference.sql.
TRIPS_BY_YEAR_SQL = "SELECT start_year AS year, count(*) AS total_trips FROM fact GROUP BY 1 ORDER BY 1"

_ROUTES = """
SELECT f.start_station_id, s.station_name AS start_station_name, f.end_station_id,
       e.station_name AS end_station_name, count(*) AS trip_count
FROM fact f JOIN dim_station s ON s.station_id = f.start_station_id
JOIN dim_station e ON e.station_id = f.end_station_id
GROUP BY ALL
"""

TOP_ROUTES_SQL = f"""
SELECT row_number() OVER (ORDER BY trip_count DESC, start_station_id, end_station_id) AS rank, *
FROM ({_ROUTES}) WHERE start_station_name <> end_station_name
ORDER BY rank LIMIT 10
"""

TOP_ROUTES_WITH_ROUND_TRIPS_SQL = f"""
SELECT row_number() OVER (ORDER BY trip_count DESC, start_station_id, end_station_id) AS rank, *
FROM ({_ROUTES}) ORDER BY rank LIMIT 10
"""

TOP_BIKES_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, bike_id) AS rank, bike_id, count(*) AS trip_count,
       CAST((200 * sum(duration) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_trip_duration
FROM fact GROUP BY bike_id ORDER BY rank LIMIT 10
"""

_SEGMENTS = """
SELECT user_type_name, start_year AS year, count(*) AS trip_count,
       CAST((200 * sum(duration) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_trip_duration
FROM fact GROUP BY ALL
"""

SEGMENTS_BY_YEAR_SQL = f"SELECT * FROM ({_SEGMENTS}) ORDER BY year, user_type_name"

SEGMENTS_IN_YEAR_SQL = f"SELECT * FROM ({_SEGMENTS}) WHERE year = 2023 ORDER BY trip_count DESC, user_type_name"


def _profile_sql(col: str, src: str = "fact_time") -> str:
    return f"""
SELECT {col}, count(*) AS trip_count,
       CAST((2 * sum(duration) + count(*)) // (2 * count(*)) AS BIGINT) AS avg_duration
FROM {src} GROUP BY 1 ORDER BY 1
"""


YEARLY_PROFILE_SQL = _profile_sql("year")
MONTHLY_PROFILE_SQL = _profile_sql("month")
HOURLY_PROFILE_SQL = _profile_sql("hour")

START_STATION_PROFILE_SQL = """
SELECT s.station_name AS start_station_name, count(*) AS trip_count,
       CAST((2 * sum(f.duration) + count(*)) // (2 * count(*)) AS BIGINT) AS avg_duration
FROM fact f JOIN dim_station s ON s.station_id = f.start_station_id
GROUP BY 1 ORDER BY trip_count DESC, start_station_name
"""

USER_PROFILE_SQL = """
SELECT user_type_name, count(*) AS trip_count, CAST(sum(duration) AS BIGINT) AS total_duration,
       CAST((2 * sum(duration) + count(*)) // (2 * count(*)) AS BIGINT) AS avg_duration
FROM fact GROUP BY ALL
"""

HOURLY_SERIES_SQL = """
SELECT year, quarter, month, day, week, weekday, hour, count(*) AS trip_count
FROM fact_time GROUP BY ALL ORDER BY year, month, day, hour
"""

TRIP_DETAILS_SQL = """
SELECT f.source_id AS trip_id, f.duration,
       strftime(t.start_time, '%m/%d/%Y %H:%M') AS start_time,
       strftime(t.end_time, '%m/%d/%Y %H:%M') AS end_time,
       s.station_name AS start_station_name, e.station_name AS end_station_name,
       f.user_type_name AS user_type, b.model
FROM fact f JOIN trips t ON t.trip_id = f.source_id
JOIN dim_station s ON s.station_id = f.start_station_id
JOIN dim_station e ON e.station_id = f.end_station_id
JOIN dim_bike b ON b.bike_id = f.bike_id
WHERE f.start_year = 2019 AND f.start_month = 1
ORDER BY t.start_time, f.source_id
"""

FILTER_TIME_RANGE_SQL = """
SELECT * FROM trips
WHERE start_time >= TIMESTAMP '2021-03-01 00:00:00' AND start_time < TIMESTAMP '2021-06-01 00:00:00'
"""
