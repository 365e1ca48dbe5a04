"""Ridership analyses over the star: volume over time, peaks, stations, segments.

Each analysis first reduces the fact to a small grouped table (per hour key,
per day, per station and period) with map-side combining, then ranks,
compares or joins that small table. Windows only ever run over such grouped
rows and are partitioned by period or station, never over raw facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripstar.functions.measures import rounded_mean, rounded_pct
from tripstar.functions.timekeys import (
    key_date,
    key_hour,
    key_month,
    key_year,
    season_index,
    season_of_month,
    season_year,
)
from tripstar.plans.star import Star, trips_in, with_user_type_name

WEEKEND_DAYS = (1, 7)  # Sunday and Saturday, with Sunday = 1
RUSH_HOURS = (7, 8, 9, 16, 17, 18)


def _mean2(df: DataFrame) -> DataFrame:
    return df.withColumn("avg_duration", rounded_mean(F.col("total_duration"), F.col("trip_count"), 2))


def _totals(df: DataFrame, *by) -> DataFrame:
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("duration").cast("long").alias("total_duration"),
    )


def day_kind(start_time_id: str = "start_time_id"):
    wd = F.dayofweek(key_date(F.col(start_time_id)))
    return F.when(wd.isin(*WEEKEND_DAYS), "weekend").otherwise("weekday")


def daily_volume(star: Star) -> DataFrame:
    """Trips and exact 2-decimal mean duration per calendar day of start."""
    t = _totals(star.fact, (F.col("start_time_id") / 10000).cast("long").alias("day_key"))
    t = t.withColumn("day", key_date(F.col("day_key") * 10000))
    return _mean2(t).select("day", "trip_count", "avg_duration")


def volume_over_time(star: Star, grain: str) -> DataFrame:
    """Trips and mean duration by hour, day, month, season or year."""
    if grain == "day":
        return daily_volume(star)
    if grain == "season":
        return seasonal_volume(star)
    k = F.col("start_time_id")
    keys = {
        "hour": [key_year(k).alias("year"), key_month(k).alias("month"),
                 F.dayofmonth(key_date(k)).alias("day"), key_hour(k).alias("hour")],
        "month": [key_year(k).alias("year"), key_month(k).alias("month")],
        "year": [key_year(k).alias("year")],
    }[grain]
    t = _totals(star.fact, *keys)
    return _mean2(t).drop("total_duration")


def monthly_volume(star: Star) -> DataFrame:
    """Trips and exact 2-decimal mean duration per start year and month."""
    t = _totals(star.fact, F.col("start_year").alias("year"), F.col("start_month").alias("month"))
    return _mean2(t).select(F.col("year").cast("int"), F.col("month").cast("int"), "trip_count", "avg_duration")


def seasonal_volume(star: Star) -> DataFrame:
    """Trips and mean duration per season of each year (December joins the next winter)."""
    monthly = _totals(star.fact, F.col("start_year").alias("y"), F.col("start_month").alias("m"))
    seasons = monthly.select(
        season_year(F.col("y"), F.col("m")).cast("int").alias("season_year"),
        season_of_month(F.col("m")).alias("season"),
        "trip_count", "total_duration",
    ).groupBy("season_year", "season").agg(
        F.sum("trip_count").cast("long").alias("trip_count"),
        F.sum("total_duration").cast("long").alias("total_duration"))
    return _mean2(seasons).select("season_year", "season", "trip_count", "avg_duration")


def busiest_hours(star: Star, k: int = 5) -> DataFrame:
    """The k hours of the day with the most trip starts; ties by hour ascending."""
    hours = star.fact.groupBy(key_hour(F.col("start_time_id")).alias("hour")).agg(
        F.count(F.lit(1)).alias("trip_count"))
    order = [F.col("trip_count").desc(), F.col("hour")]
    top = hours.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "hour", "trip_count")


def weekday_vs_weekend(star: Star, by_user_type: bool = False) -> DataFrame:
    """Trips and mean duration on weekdays against weekends (Saturday, Sunday)."""
    if by_user_type:
        f = with_user_type_name(star)
        t = _totals(f, "user_type_name", day_kind().alias("day_kind"))
        return _mean2(t).select("user_type_name", "day_kind", "trip_count", "avg_duration")
    t = _totals(star.fact, day_kind().alias("day_kind"))
    return _mean2(t).select("day_kind", "trip_count", "avg_duration")


def daily_counts(star: Star) -> DataFrame:
    """Trip starts per calendar date (one row per date with trips).

    The date comes from one minute of each day. Taken from the grouping key, conditions on it would be worked out
    for every trip before they are counted.
    """
    return star.fact.groupBy((F.col("start_time_id") / 10000).cast("long").alias("day_key")).agg(
        F.count(F.lit(1)).alias("trips"), F.max("start_time_id").alias("minute")
    ).select(key_date(F.col("minute")).alias("day"), "trips")


def distinct_days(calendar: DataFrame, kind: str) -> DataFrame:
    """Distinct dates of one kind from a special-days table (names and repeats ignored)."""
    return calendar.filter(F.col("kind") == kind).select("day").distinct()


def event_day_lift(star: Star, calendar: DataFrame, kind: str = "event") -> DataFrame:
    """Trips on each special day against the mean of comparable ordinary days.

    baseline is the mean daily count over the other dates of the same year,
    month and weekday, dates without trips counting as 0; lift is
    trip_count / baseline, NULL when the baseline is 0.
    """
    days = distinct_days(calendar, kind)
    daily = daily_counts(star).select(
        "day", "trips",
        F.year("day").alias("y"), F.month("day").alias("m"), F.dayofweek("day").alias("wd"))
    ev = days.select(
        "day", F.year("day").alias("y"), F.month("day").alias("m"), F.dayofweek("day").alias("wd"),
        # dates in the month that share the weekday, minus the day itself
        (F.size(F.filter(
            F.sequence(F.trunc("day", "month"), F.last_day("day")),
            lambda d: F.dayofweek(d) == F.dayofweek(F.col("day")),
        )) - 1).alias("others"),
    )
    # Special days are few and `daily` has one row per date, so both sides are
    # small; grouping by (y, m, wd) keeps the comparison an equi-join.
    same = ev.alias("e").join(daily.alias("d"), ["y", "m", "wd"], "left")
    agg = same.groupBy(F.col("e.day").alias("day"), F.col("e.others").alias("others")).agg(
        F.coalesce(F.sum(F.when(F.col("d.day") == F.col("e.day"), F.col("d.trips"))), F.lit(0))
        .cast("long").alias("trip_count"),
        F.coalesce(F.sum(F.when(F.col("d.day") != F.col("e.day"), F.col("d.trips"))), F.lit(0))
        .cast("long").alias("other_trips"),
    )
    baseline = F.when(F.col("others") > 0, F.col("other_trips") / F.col("others")).otherwise(F.lit(0.0))
    return agg.select(
        "day", "trip_count", baseline.alias("baseline"),
        F.when(baseline != 0, F.col("trip_count") / baseline).alias("lift"),
    )


def station_rank(star: Star) -> DataFrame:
    """Stations ranked each start year by starts plus ends (a round trip counts twice)."""
    ends = F.explode(F.array("start_station_id", "end_station_id")).alias("station_id")
    f = star.fact.select(F.col("start_year").alias("year"), trips_in(star.fact).alias("n"), ends)
    act = f.groupBy("year", "station_id").agg(F.sum("n").alias("activity"))
    ranked = act.withColumn("rank", F.rank().over(Window.partitionBy("year").orderBy(F.col("activity").desc())))
    names = star.dim_station.select("station_id", "station_name")
    return ranked.join(names, "station_id").select(
        F.col("year").cast("int"), "station_id", "station_name", "activity", F.col("rank").cast("int"))


def in_rush_hour(rush_hours=RUSH_HOURS) -> Column:
    """Whether a trip starts in a rush hour from Monday to Friday."""
    k = F.col("start_time_id")
    return F.dayofweek(key_date(k)).between(2, 6) & key_hour(k).isin(*rush_hours)


def peak_congestion(star: Star) -> DataFrame:
    """Share of each station's departures in weekday rush hours (a grouped fact tells them in `rush`)."""
    n = trips_in(star.fact)
    rush = F.col("rush") if "rush" in star.fact.columns else in_rush_hour()
    t = star.fact.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.sum(n).alias("departures"),
        F.sum(F.when(rush, n).otherwise(0)).alias("rush_departures"),
    )
    names = star.dim_station.select("station_id", "station_name")
    return t.join(names, "station_id").select(
        "station_id", "station_name", "departures", F.col("rush_departures").cast("long"),
        rounded_pct(F.col("rush_departures"), F.col("departures"), 2).alias("rush_pct"))


def seasonal_station_shift(star: Star) -> DataFrame:
    """Station rank per season and its change from the immediately preceding season."""
    f = star.fact.select(
        season_year(F.col("start_year"), F.col("start_month")).cast("int").alias("season_year"),
        season_of_month(F.col("start_month")).alias("season"),
        F.explode(F.array("start_station_id", "end_station_id")).alias("station_id"),
    )
    act = f.groupBy("season_year", "season", "station_id").agg(F.count(F.lit(1)).alias("activity"))
    ranked = act.withColumn(
        "rank", F.rank().over(Window.partitionBy("season_year", "season").orderBy(F.col("activity").desc()))
    ).withColumn("idx", season_index(F.col("season_year"), F.col("season")))
    # Per station, the previous row is the previous season only if its index is one less.
    w = Window.partitionBy("station_id").orderBy("idx")
    prev_idx = F.lag("idx").over(w)
    prev_rank = F.when(prev_idx == F.col("idx") - 1, F.lag("rank").over(w))
    out = ranked.withColumn("prev_rank", prev_rank.cast("int"))
    return out.select(
        "season_year", "season", "station_id", "activity", F.col("rank").cast("int"), "prev_rank",
        (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change"))


def user_type_share(star: Star) -> DataFrame:
    """Monthly trips and share of trips per user type; shares of a month sum to 1."""
    f = with_user_type_name(star)
    t = f.groupBy(F.col("start_year").alias("year"), F.col("start_month").alias("month"), "user_type_name") \
        .agg(F.count(F.lit(1)).alias("trip_count"))
    month_total = F.sum("trip_count").over(Window.partitionBy("year", "month"))
    return t.select(F.col("year").cast("int"), F.col("month").cast("int"), "user_type_name", "trip_count",
                    (F.col("trip_count") / month_total).alias("share"))


def holiday_duration(star: Star, calendar: DataFrame, kind: str = "holiday") -> DataFrame:
    """Mean duration per user type on holidays against other days."""
    hol = distinct_days(calendar, kind).select(F.col("day").alias("_hday"), F.lit(True).alias("_hol"))
    # Days are joined after grouping: a few rows per date instead of every trip.
    daily = _totals(with_user_type_name(star), "user_type_name", key_date(F.col("start_time_id")).alias("_day"))
    t = daily.join(hol, daily["_day"] == hol["_hday"], "left").groupBy(
        "user_type_name", F.coalesce(F.col("_hol"), F.lit(False)).alias("on_holiday")).agg(
        F.sum("trip_count").alias("trip_count"), F.sum("total_duration").alias("total_duration"))
    return _mean2(t).select("user_type_name", "on_holiday", "trip_count", "avg_duration")


# Reference SQL (DuckDB) for tests; bodies follow tripstar/plans/star_reference.sql
# (a body starting with a comma adds common table expressions to that chain).
_MEAN2 = "CAST((200 * sum(duration) + count(*)) // (2 * count(*)) AS DOUBLE) / 100"

DAILY_VOLUME_SQL = f"""
SELECT CAST(start_time AS DATE) AS day, count(*) AS trip_count, {_MEAN2} AS avg_duration
FROM fact GROUP BY 1
"""

YEARLY_VOLUME_SQL = f"""
SELECT start_year AS year, count(*) AS trip_count, {_MEAN2} AS avg_duration FROM fact GROUP BY 1
"""

HOURLY_VOLUME_SQL = f"""
SELECT start_year AS year, start_month AS month, CAST(day(start_time) AS INTEGER) AS day,
       CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS trip_count, {_MEAN2} AS avg_duration
FROM fact GROUP BY 1, 2, 3, 4
"""

MONTHLY_VOLUME_SQL = f"""
SELECT start_year AS year, start_month AS month, count(*) AS trip_count, {_MEAN2} AS avg_duration
FROM fact GROUP BY 1, 2
"""

_SEASONS = """
SELECT *, CASE WHEN start_month = 12 THEN start_year + 1 ELSE start_year END AS season_year,
       CASE WHEN start_month IN (12, 1, 2) THEN 'winter' WHEN start_month IN (3, 4, 5) THEN 'spring'
            WHEN start_month IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season
FROM fact
"""

SEASONAL_VOLUME_SQL = f"""
SELECT season_year, season, count(*) AS trip_count, {_MEAN2} AS avg_duration
FROM ({_SEASONS}) GROUP BY 1, 2
"""

BUSIEST_HOURS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, hour(start_time)) AS rank,
       hour(start_time) AS hour, count(*) AS trip_count
FROM fact GROUP BY 2 ORDER BY rank LIMIT 5
"""

_DAY_KIND = "CASE WHEN dayofweek(start_time) IN (0, 6) THEN 'weekend' ELSE 'weekday' END"

WEEKDAY_VS_WEEKEND_SQL = f"""
SELECT {_DAY_KIND} AS day_kind, count(*) AS trip_count, {_MEAN2} AS avg_duration FROM fact GROUP BY 1
"""

WEEKDAY_VS_WEEKEND_BY_USER_TYPE_SQL = f"""
SELECT user_type_name, {_DAY_KIND} AS day_kind, count(*) AS trip_count, {_MEAN2} AS avg_duration
FROM fact GROUP BY 1, 2
"""

EVENT_DAY_LIFT_SQL = """
, daily AS (SELECT CAST(start_time AS DATE) AS day, count(*) AS n FROM fact GROUP BY 1),
ev AS (SELECT DISTINCT day FROM calendar_days WHERE kind = 'event'),
others AS (
    SELECT ev.day, d.d AS other
    FROM ev, LATERAL (
        SELECT CAST(x AS DATE) AS d
        FROM generate_series(CAST(date_trunc('month', ev.day) AS TIMESTAMP),
                             CAST(last_day(ev.day) AS TIMESTAMP), INTERVAL 1 DAY) g(x)
    ) d
    WHERE dayofweek(d.d) = dayofweek(ev.day) AND d.d <> ev.day
),
base AS (
    SELECT o.day, CAST(sum(coalesce(dl.n, 0)) AS DOUBLE) / count(*) AS baseline
    FROM others o LEFT JOIN daily dl ON dl.day = o.other GROUP BY o.day
)
SELECT ev.day, coalesce(dl.n, 0) AS trip_count, coalesce(b.baseline, 0) AS baseline,
       CASE WHEN coalesce(b.baseline, 0) <> 0 THEN coalesce(dl.n, 0) / b.baseline END AS lift
FROM ev LEFT JOIN daily dl ON dl.day = ev.day LEFT JOIN base b ON b.day = ev.day
"""

STATION_RANK_SQL = """
, act AS (
    SELECT start_year AS year, station_id, count(*) AS activity FROM (
        SELECT start_year, start_station_id AS station_id FROM fact
        UNION ALL SELECT start_year, end_station_id FROM fact) GROUP BY 1, 2
)
SELECT a.year, a.station_id, s.station_name, a.activity,
       CAST(rank() OVER (PARTITION BY a.year ORDER BY a.activity DESC) AS INTEGER) AS rank
FROM act a JOIN dim_station s USING (station_id)
"""

PEAK_CONGESTION_SQL = """
SELECT f.start_station_id AS station_id, s.station_name, count(*) AS departures,
       count(*) FILTER (WHERE dayofweek(f.start_time) BETWEEN 1 AND 5
                        AND hour(f.start_time) IN (7, 8, 9, 16, 17, 18)) AS rush_departures,
       CAST((20000 * count(*) FILTER (WHERE dayofweek(f.start_time) BETWEEN 1 AND 5
                        AND hour(f.start_time) IN (7, 8, 9, 16, 17, 18)) + count(*)) // (2 * count(*))
            AS DOUBLE) / 100 AS rush_pct
FROM fact f JOIN dim_station s ON s.station_id = f.start_station_id
GROUP BY 1, 2
"""

SEASONAL_STATION_SHIFT_SQL = f"""
, s AS ({_SEASONS}),
act AS (
    SELECT season_year, season, station_id, count(*) AS activity FROM (
        SELECT season_year, season, start_station_id AS station_id FROM s
        UNION ALL SELECT season_year, season, end_station_id FROM s) GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY season_year, season ORDER BY activity DESC) AS INTEGER) AS rank,
           season_year * 4 + CASE season WHEN 'winter' THEN 0 WHEN 'spring' THEN 1
                                          WHEN 'summer' THEN 2 ELSE 3 END AS idx
    FROM act
)
SELECT r.season_year, r.season, r.station_id, r.activity, r.rank, p.rank AS prev_rank,
       p.rank - r.rank AS rank_change
FROM ranked r LEFT JOIN ranked p ON p.station_id = r.station_id AND p.idx = r.idx - 1
"""

USER_TYPE_SHARE_SQL = """
SELECT start_year AS year, start_month AS month, user_type_name, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY start_year, start_month) AS share
FROM fact GROUP BY 1, 2, 3
"""

HOLIDAY_DURATION_SQL = f"""
SELECT user_type_name, (h.day IS NOT NULL) AS on_holiday, count(*) AS trip_count, {_MEAN2} AS avg_duration
FROM fact f LEFT JOIN (SELECT DISTINCT day FROM calendar_days WHERE kind = 'holiday') h
  ON h.day = CAST(f.start_time AS DATE)
GROUP BY 1, 2
"""
