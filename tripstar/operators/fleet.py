"""Where bikes and docks run short, and how station names changed.

All three reports reduce the trips to grouped rows first and attach station
names to those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripstar.functions.timekeys import key_hour
from tripstar.operators.clean import NULL_TEXT, UNKNOWN
from tripstar.plans.star import Star

UNKNOWN_BIKE = -1


def _named(stations: DataFrame, star: Star) -> DataFrame:
    return stations.join(star.dim_station.select("station_id", "station_name"), "station_id")


def bike_moves(fact: DataFrame) -> DataFrame:
    """`taken_from` and `brought_to` of each move of a bike between two trips.

    A bike was moved if a trip starts at another station than the one where its
    previous trip (by start minute, then trip id) ended. Trips are compared
    within each day of a bike, and the days of a bike by their first and last
    trip, so a bike with very many trips is spread over tasks.
    """
    day = (F.col("start_time_id") / 10000).cast("long").alias("day")
    trips = fact.filter(F.col("bike_id") != UNKNOWN_BIKE).select(
        "bike_id", day, F.struct("start_time_id", "source_id").alias("at"), "start_station_id", "end_station_id")
    within = trips.select(
        F.lag("end_station_id").over(Window.partitionBy("bike_id", "day").orderBy("at")).alias("taken_from"),
        F.col("start_station_id").alias("brought_to"))
    days = trips.groupBy("bike_id", "day").agg(
        F.min_by("start_station_id", "at").alias("brought_to"), F.max_by("end_station_id", "at").alias("last_end"))
    between = days.select(
        F.lag("last_end").over(Window.partitionBy("bike_id").orderBy("day")).alias("taken_from"), "brought_to")
    # A first trip has no previous one; the comparison with NULL drops it.
    return within.unionAll(between).filter("taken_from != brought_to")


def bike_relocations(star: Star) -> DataFrame:
    """Bikes moved between trips per station: how many were taken away and how many brought."""
    routes = bike_moves(star.fact).groupBy("taken_from", "brought_to").agg(F.count("*").alias("n"))
    none = F.lit(0).cast("long")
    ends = F.array(
        F.struct(F.col("taken_from").alias("station_id"), F.col("n").alias("taken"), none.alias("brought")),
        F.struct(F.col("brought_to").alias("station_id"), none.alias("taken"), F.col("n").alias("brought")),
    )
    stations = routes.select(F.inline(ends)).groupBy("station_id").agg(
        F.sum("taken").alias("bikes_taken"), F.sum("brought").alias("bikes_brought"))
    return _named(stations, star).select(
        "station_id", "station_name", "bikes_taken", "bikes_brought",
        (F.col("bikes_brought") - F.col("bikes_taken")).alias("net_change"))


def station_gaps(star: Star) -> DataFrame:
    """First and last day of use per station, and its longest run of days without a trip.

    Expects a star whose fact has `start_day` and `end_day`. A station counts as used on the day when a trip
    starts or ends there. Of equally long gaps the earliest is given.
    """
    ends = F.array(*[F.struct(F.col(f"{side}_station_id").alias("station_id"), F.col(f"{side}_day").alias("day")) for side in ("start", "end")])
    days = star.fact.select(F.inline(ends)).distinct()
    # A station has one row per day at most.
    last = F.lag("day").over(Window.partitionBy("station_id").orderBy("day"))
    gap = F.struct((F.date_diff("day", "last") - 1).alias("days"), (-F.unix_date("last")).alias("earlier"))
    found = days.withColumn("last", last).groupBy("station_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("days_used"),
        F.max(F.when(F.col("last").isNotNull(), gap)).alias("gap"))
    longest = F.coalesce("gap.days", F.lit(0)).cast("long")
    return _named(found, star).select(
        "station_id", "station_name", "first_day", "last_day", "days_used", longest.alias("longest_gap"),
        F.when(longest > 0, F.date_from_unix_date(1 - F.col("gap.earlier"))).alias("gap_start"))


def fleet_in_use(trips: DataFrame) -> DataFrame:
    """Per day: the most trips under way in one minute, the first such minute, and all minutes ridden.

    A trip is under way from its start minute up to its end minute. Trips are reduced to the change in each
    minute; a day starts with what is left of the days before it.
    """
    moves = F.array(F.struct(F.col("start_time").alias("at"), F.lit(1).alias("n")), F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("n")))
    minutes = trips.filter("end_time > start_time").select(F.inline(moves)).groupBy("at").agg(F.sum("n").alias("n"))
    minutes = minutes.withColumn("day", F.to_date("at"))
    # From here on one row per day: a calendar has few.
    calendar = Window.orderBy("day")
    days = minutes.groupBy("day").agg(F.sum("n").alias("n")).select(
        "day", F.sum("n").over(calendar).alias("left"), F.lead("day").over(calendar).alias("next"))
    # Each day starts at 00:00 with the trips from before; days without a start or end are filled in.
    later = F.when(F.col("left") > 0, F.sequence(F.date_add("day", 1), "next"))
    opening = days.select(F.explode(later).alias("day"), F.col("left").alias("n"))
    every = minutes.unionByName(opening.withColumn("at", F.col("day").cast("timestamp_ntz"))).groupBy("day", "at").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("day").orderBy("at")
    until = F.coalesce(F.lead("at").over(order), F.date_add("day", 1).cast("timestamp_ntz"))
    spans = every.select("day", "at", F.sum("n").over(order).alias("n"), F.timestamp_diff("MINUTE", F.col("at"), until).alias("minutes"))
    busiest = F.struct("n", (-F.timestamp_diff("MINUTE", F.col("day").cast("timestamp_ntz"), F.col("at"))).alias("earlier"), "at")
    return spans.filter("n > 0").groupBy("day").agg(F.max(busiest).alias("b"), F.sum(F.col("n") * F.col("minutes")).alias("riding_minutes")).select(
        "day", F.col("b.n").alias("peak_trips"), F.col("b.at").alias("peak_at"), "riding_minutes")


def station_hourly_balance(star: Star) -> DataFrame:
    """Departures against arrivals per station and hour of the day, all days pooled."""
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), key_hour(F.col("start_time_id")).alias("hour"),
                 F.lit(1).alias("out"), F.lit(0).alias("back")),
        F.struct(F.col("end_station_id").alias("station_id"), key_hour(F.col("end_time_id")).alias("hour"),
                 F.lit(0).alias("out"), F.lit(1).alias("back")),
    )
    hours = star.fact.select(F.inline(ends)).groupBy("station_id", "hour").agg(
        F.sum("out").alias("departures"), F.sum("back").alias("arrivals"))
    return _named(hours, star).select(
        "station_id", "station_name", F.col("hour").cast("int"), "departures", "arrivals",
        (F.col("arrivals") - F.col("departures")).alias("net_arrivals"))


def station_name_history(trips: DataFrame) -> DataFrame:
    """Every real name a station id has carried, when trips used it and whether it is the current one.

    The current name is the one the station dimension has: that of the latest trip.
    """
    ends = F.array(*[
        F.struct(F.col(f"{end}_station_id").alias("station_id"), F.col(f"{end}_station_name").alias("station_name"))
        for end in ("start", "end")])
    names = (
        trips.select("trip_id", "start_time", F.inline(ends))
        .filter(~F.col("station_name").isin(UNKNOWN, NULL_TEXT))
        .groupBy("station_id", "station_name").agg(
            F.min("start_time").alias("first_seen"), F.max("start_time").alias("last_seen"),
            F.count("*").alias("mentions"), F.max(F.struct("start_time", "trip_id")).alias("latest"))
    )
    newest = Window.partitionBy("station_id").orderBy(F.desc("latest"), F.desc("station_name"))
    return names.select("station_id", "station_name", "first_seen", "last_seen", "mentions",
                        (F.row_number().over(newest) == 1).alias("is_current"))


# Reference SQL (DuckDB) for tests; bodies follow tripstar/plans/star_reference.sql.
BIKE_RELOCATIONS_SQL = """
, steps AS (
    SELECT start_station_id AS brought_to,
           lag(end_station_id) OVER (PARTITION BY bike_id ORDER BY start_time, source_id) AS taken_from
    FROM fact WHERE bike_id <> -1
),
moves AS (SELECT * FROM steps WHERE taken_from <> brought_to),
ends AS (
    SELECT taken_from AS station_id, 1 AS taken, 0 AS brought FROM moves
    UNION ALL SELECT brought_to, 0, 1 FROM moves
)
SELECT station_id, station_name, sum(taken), sum(brought), sum(brought) - sum(taken)
FROM ends JOIN dim_station USING (station_id) GROUP BY ALL
"""

STATION_HOURLY_BALANCE_SQL = """
, ends AS (
    SELECT start_station_id AS station_id, hour(start_time) AS hour, 1 AS departed, 0 AS arrived FROM trips
    UNION ALL SELECT end_station_id, hour(end_time), 0, 1 FROM trips
)
SELECT station_id, station_name, hour, sum(departed), sum(arrived), sum(arrived) - sum(departed)
FROM ends JOIN dim_station USING (station_id) GROUP BY ALL
"""

STATION_NAME_HISTORY_SQL = """
SELECT c.station_id, c.name, min(c.start_time), max(c.start_time), count(*), c.name = d.station_name
FROM station_candidates c JOIN dim_station d USING (station_id)
WHERE c.name NOT IN ('UNKNOWN', 'NULL') GROUP BY c.station_id, c.name, d.station_name
"""

STATION_GAPS_SQL = """
SELECT u.station_id, s.station_name, min(day) AS first_day, max(day) AS last_day, count(*) AS days_used,
       max(gap) AS longest_gap, CASE WHEN max(gap) > 0 THEN arg_max(last_use + 1, (gap, -epoch(last_use))) END AS gap_start
FROM (SELECT *, coalesce(day - last_use - 1, 0) AS gap
      FROM (SELECT *, lag(day) OVER (PARTITION BY station_id ORDER BY day) AS last_use
            FROM (SELECT start_station_id AS station_id, CAST(start_time AS DATE) AS day FROM trips
                  UNION SELECT end_station_id, CAST(end_time AS DATE) FROM trips))) u
JOIN dim_station s ON s.station_id = u.station_id GROUP BY ALL
"""

# Every minute of every trip, counted one by one.
FLEET_IN_USE_SQL = """
SELECT CAST(m AS DATE) AS day, max(n) AS peak_trips, arg_max(m, (n, -epoch(m))) AS peak_at, CAST(sum(n) AS BIGINT) AS riding_minutes
FROM (SELECT m, count(*) AS n
      FROM (SELECT unnest(range(CAST(start_time AS TIMESTAMP), CAST(end_time AS TIMESTAMP), INTERVAL 1 MINUTE)) AS m FROM trips)
      GROUP BY m)
GROUP BY ALL
"""
