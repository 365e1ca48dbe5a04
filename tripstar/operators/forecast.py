"""Forecast of trip starts per station and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Whole weeks, so that equal weekdays are compared: a year, and about a quarter.
YEAR, RECENT = 364, 91


def daily_starts(fact: DataFrame) -> DataFrame:
    """Trip starts per station and day, from a fact with start keys."""
    day = F.to_date((F.col("start_time_id") / 10000).cast("long").cast("string"), "yyyyMMdd")
    return fact.groupBy(F.col("start_station_id").alias("station_id"), day.alias("day")).agg(F.count("*").alias("starts"))


def forecast_station_demand(starts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Expected and actual trip starts per station and day from `first` to `last`, for stations used before.

    `starts` has one row per station and day with trips. Only days before `first` are learned from. A
    station's level is the mean of two estimates: its last 13 weeks, raised by what the season did to the whole
    network a year ago, and its same days a year ago, raised by how the network has grown since. Whole periods
    are averaged because a single day of a single station is mostly chance. The network's weekdays of the last
    year shape the days. Where the network has no trips from over a year ago, the last 13 weeks alone count.
    Periods of more than a year reach into days that are not known yet; these count as days without trips.
    """
    length = (last - first).days + 1
    back = F.date_diff(F.lit(first), F.col("day"))
    past = starts.filter(back > 0)

    def total(newest: int, oldest: int):
        return F.coalesce(F.sum(F.when(back.between(newest, oldest), F.col("starts"))), F.lit(0))

    levels = {
        "recent": total(1, RECENT),
        "year_ago": total(YEAR - length + 1, YEAR),
        "recent_year_ago": total(YEAR + 1, YEAR + RECENT),
    }
    network = past.agg(*[v.alias(k) for k, v in levels.items()]).first()
    weekdays = {r[0]: r[1] for r in past.filter(back <= YEAR).groupBy(F.weekday("day")).agg(F.sum("starts")).collect()}
    mean = sum(weekdays.values()) / 7
    shape = F.array(*[F.lit(weekdays.get(d, 0) / mean if mean else 1.0) for d in range(7)])

    level = F.col("recent") / RECENT
    if network["recent_year_ago"]:
        season = network["year_ago"] / length / (network["recent_year_ago"] / RECENT)
        growth = network["recent"] / network["recent_year_ago"]
        level = (level * season + F.col("year_ago") / length * growth) / 2
    stations = past.groupBy("station_id").agg(*[v.alias(k) for k, v in levels.items()]).select("station_id", level.alias("level"))
    days = stations.select("station_id", "level", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    actual = starts.filter(F.col("day").between(first, last))
    return days.join(actual, ["station_id", "day"], "left").select(
        "station_id", "day", (F.col("level") * F.get(shape, F.weekday("day"))).alias("predicted"),
        F.coalesce("starts", F.lit(0).cast("long")).alias("actual"))


# Reference SQL (DuckDB) for tests, for July to September 2024; the body follows tripstar/plans/star_reference.sql.
FORECAST_STATION_DEMAND_SQL = """
, starts AS (SELECT start_station_id AS station_id, CAST(start_time AS DATE) AS day FROM trips),
past AS (SELECT * FROM starts WHERE day < DATE '2024-07-01'),
network AS (
    SELECT count(*) FILTER (day >= DATE '2024-04-01') AS spring,
           count(*) FILTER (day BETWEEN DATE '2023-07-03' AND DATE '2023-10-02') AS summer_before,
           count(*) FILTER (day BETWEEN DATE '2023-04-03' AND DATE '2023-07-02') AS spring_before
    FROM past
),
levels AS (
    SELECT station_id,
           count(*) FILTER (day >= DATE '2024-04-01') AS spring,
           count(*) FILTER (day BETWEEN DATE '2023-07-03' AND DATE '2023-10-02') AS summer_before
    FROM past GROUP BY station_id
),
weekdays AS (
    SELECT isodow(day) AS weekday, 7 * count(*) / sum(count(*)) OVER () AS factor
    FROM past WHERE day >= DATE '2023-07-03' GROUP BY ALL
),
days AS (SELECT CAST(unnest(range(DATE '2024-07-01', DATE '2024-10-01', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT l.station_id, d.day,
       (l.spring * n.summer_before / n.spring_before + l.summer_before * n.spring / n.spring_before) / 92 / 2 * w.factor,
       (SELECT count(*) FROM starts s WHERE s.station_id = l.station_id AND s.day = d.day)
FROM levels l CROSS JOIN days d CROSS JOIN network n JOIN weekdays w ON w.weekday = isodow(d.day)
"""
