"""The four dimensions of the trip star, built from de-duplicated trips.

Dimensions are type 1 (overwritten, no history). Station names and bike
models are chosen by a stored rank rather than by load order: each stored row
keeps the rank of the candidate that won, and a new batch only competes with
that rank. So loading batches in any order gives the same dimension.

All choices are grouped `max` aggregates. They combine map-side, so a station
that starts a third of all trips is reduced inside the scan tasks and never
gathered whole into one task. Trips are first reduced to the latest of each year
by a maximum over plain numbers, which needs no sorting (see `latest_trips`);
only those few rows are compared by their whole rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.functions.timekeys import key_timestamp, time_key
from tripstar.operators.clean import NULL_TEXT, UNKNOWN
from tripstar.operators.keys import assign_ordered_keys

DIM_TIME_COLUMNS = ["time_id", "ts", "year", "quarter", "month", "day", "week", "weekday", "hour", "minute"]
STATION_RANK_COLUMNS = ["name_real", "name_seen", "name_trip"]
BIKE_RANK_COLUMNS = ["model_known", "model_seen", "model_trip"]
# A time key without its year (27 bits) and the low bits of a trip id fit into one long together.
IN_YEAR, TRIP_BITS = 10 ** 8, 34


def time_attributes(ts_col: str = "ts", with_week: bool = True) -> list:
    ts = F.col(ts_col)
    cols = [
        time_key(ts).alias("time_id"),
        ts.alias("ts"),
        F.year(ts).alias("year"),
        F.quarter(ts).alias("quarter"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
    ]
    if with_week:
        cols.append(F.weekofyear(ts).alias("week"))
    cols += [
        F.dayofweek(ts).alias("weekday"),
        F.hour(ts).alias("hour"),
        F.minute(ts).alias("minute"),
    ]
    return cols


def build_dim_time(trips: DataFrame, with_week: bool = True) -> DataFrame:
    """One row per distinct start or end minute, keyed YYYYMMDDHHMI.

    week is ISO 8601 beside the calendar year; weekday is Sunday 1 to
    Saturday 7. Attributes come from the wall-clock parts, never shifted.
    """
    minutes = (
        trips.select(F.explode(F.array("start_time", "end_time")).alias("ts"))
        .distinct()
    )
    return minutes.select(*time_attributes("ts", with_week))


def latest_trips(trips: DataFrame, *keys: str) -> DataFrame:
    """Per `keys` and year at least, the start time and id of the trip with the greatest (start time, trip id).

    Both are packed into one number: its maximum is kept in a hash table, that of a struct would sort all rows.
    Trip ids that differ above their low bits stay in rows of their own.
    """
    start, trip = time_key(F.col("start_time")), F.col("trip_id").cast("long")
    low = F.lit(2 ** TRIP_BITS - 1)
    packed = F.shiftleft(F.pmod(start, F.lit(IN_YEAR)), TRIP_BITS).bitwiseOR(trip.bitwiseAND(low))
    latest = trips.groupBy(*keys, F.year("start_time").alias("year"), F.shiftright(trip, TRIP_BITS).alias("high")).agg(
        F.max(packed).alias("latest"))
    minute = F.col("year").cast("long") * IN_YEAR + F.shiftright("latest", TRIP_BITS)
    return latest.select(*keys, key_timestamp(minute).alias("start_time"),
                         F.shiftleft("high", TRIP_BITS).bitwiseOR(F.col("latest").bitwiseAND(low)).alias("trip_id"))


def name_candidate(end: str) -> Column:
    """The name a trip gives its `start` or `end` station, after what ranks it."""
    return ranked_name(F.col(f"{end}_station_name"))


def ranked_name(name: Column) -> Column:
    return F.struct(
        (~name.isin(UNKNOWN, NULL_TEXT)).alias("name_real"),
        F.col("start_time").alias("name_seen"),
        F.col("trip_id").alias("name_trip"),
        name.alias("name"),
    )


def station_ends(start_name: Column, end_name: Column) -> Column:
    """Both stations of a row, each with its name candidate, for `F.inline`."""
    return F.array(
        F.struct(F.col("start_station_id").alias("station_id"), start_name.alias("candidate")),
        F.struct(F.col("end_station_id").alias("station_id"), end_name.alias("candidate")),
    )


def choose_station_names(candidates: DataFrame) -> DataFrame:
    """The station dimension from rows of (station_id, candidate)."""
    best = candidates.groupBy("station_id").agg(F.max("candidate").alias("b"))
    return best.select(
        F.col("station_id").cast("int"),
        F.when(F.col("b.name_real"), F.col("b.name")).otherwise(F.lit(UNKNOWN)).alias("station_name"),
        F.col("b.name_real").alias("name_real"),
        F.col("b.name_seen").alias("name_seen"),
        F.col("b.name_trip").alias("name_trip"),
    )


def load_dim_station(trips: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per station id seen at either trip end; the latest real name wins.

    A real name is anything but UNKNOWN and the text NULL. The winner is the
    candidate with the greatest (is real, start time, trip id, name); with no
    real candidate the name is UNKNOWN. `existing` is a stored dimension with
    its rank columns, which then competes with the new candidates.
    """
    ends = F.array(*[F.struct(F.col(f"{end}_station_id").alias("station_id"), F.col(f"{end}_station_name").alias("name"))
                     for end in ("start", "end")])
    named = latest_trips(trips.select("start_time", "trip_id", F.inline(ends)), "station_id", "name")
    cand = named.select("station_id", ranked_name(F.col("name")).alias("candidate"))
    if existing is not None:
        cand = cand.unionByName(existing.select(
            "station_id", F.struct(*STATION_RANK_COLUMNS, F.col("station_name").alias("name")).alias("candidate")))
    return choose_station_names(cand)


def load_dim_bike(trips: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per bike id (-1 included) with the model of its latest trip of known model.

    Ties go to the greater trip id, then the greater model. A bike with no
    known model, and bike -1 always, has UNKNOWN.
    """
    cand = latest_trips(trips, "bike_id", "model").select(
        "bike_id",
        ((F.col("model") != UNKNOWN) & (F.col("bike_id") != -1)).alias("model_known"),
        F.col("start_time").alias("model_seen"),
        F.col("trip_id").alias("model_trip"),
        "model",
    )
    if existing is not None:
        cand = cand.unionByName(existing.select("bike_id", *BIKE_RANK_COLUMNS, "model"))
    best = cand.groupBy("bike_id").agg(
        F.max(F.struct("model_known", "model_seen", "model_trip", "model")).alias("b"))
    return best.select(
        F.col("bike_id").cast("int"),
        F.when(F.col("b.model_known"), F.col("b.model")).otherwise(F.lit(UNKNOWN)).alias("model"),
        F.col("b.model_known").alias("model_known"),
        F.col("b.model_seen").alias("model_seen"),
        F.col("b.model_trip").alias("model_trip"),
    )


def load_dim_user_type(trips: DataFrame, existing: DataFrame | None = None,
                       col: str = "user_type") -> DataFrame:
    """One surrogate id per distinct (already trimmed) user type.

    A fresh load numbers names 1, 2, 3 ... in code-point order; later batches
    give unseen names the next unused ids and never change existing ids.
    """
    names = trips.select(F.trim(F.col(col)).alias("user_type_name")).distinct()
    names = names.filter(F.col("user_type_name").isNotNull())
    start_after = 0
    if existing is not None:
        names = names.join(existing.select("user_type_name"), "user_type_name", "left_anti")
        top = existing.agg(F.max("user_type_id")).first()[0]
        start_after = int(top or 0)
    fresh = assign_ordered_keys(names, ["user_type_name"], "user_type_id", start_after, id_type="int")
    fresh = fresh.select("user_type_id", "user_type_name")
    if existing is not None:
        return existing.select("user_type_id", "user_type_name").unionByName(fresh)
    return fresh


# Reference SQL (DuckDB) for tests; bodies follow tripstar/plans/star_reference.sql.
BUILD_DIM_TIME_SQL = "SELECT * FROM dim_time"
LOAD_DIM_STATION_SQL = "SELECT station_id, station_name FROM dim_station"
LOAD_DIM_BIKE_SQL = "SELECT bike_id, model FROM dim_bike"
LOAD_DIM_USER_TYPE_SQL = "SELECT user_type_id, user_type_name FROM dim_user_type"
