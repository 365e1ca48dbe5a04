"""The trip star: one fact and four dimensions, as a named bundle of DataFrames.

`build_star` derives the whole star from raw rows without writing anything,
so a report can be planned end to end by Catalyst from the raw scan; the
warehouse jobs in `tripstar.plans.warehouse` write the same tables to Parquet.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.functions.timekeys import time_key
from tripstar.operators.clean import clean_trips
from tripstar.operators.dedupe import dedupe_trips
from tripstar.operators.dims import (
    build_dim_time,
    choose_station_names,
    load_dim_bike,
    load_dim_station,
    load_dim_user_type,
    name_candidate,
    station_ends,
)
from tripstar.session import ensure_checkpoint_dir

FACT_COLUMNS = [
    "fact_id", "source_id", "duration", "start_time_id", "end_time_id",
    "start_station_id", "end_station_id", "bike_id", "user_type_id", "start_year", "start_month",
]
# Columns compared to decide whether a re-sent trip is an update.
COMPARED = ["duration", "start_time", "end_time", "start_station_id", "end_station_id", "bike_id", "user_type"]


class Star:
    """Fact and dimensions; each is built on first use, so a report only
    pays for the tables it touches."""

    def __init__(self, fact, dim_time, dim_station, dim_bike, dim_user_type):
        self._make = {
            "fact": fact, "dim_time": dim_time, "dim_station": dim_station,
            "dim_bike": dim_bike, "dim_user_type": dim_user_type,
        }

    def _get(self, name: str) -> DataFrame:
        v = self._make[name]
        return v() if callable(v) else v

    @cached_property
    def fact(self) -> DataFrame:
        return self._get("fact")

    @cached_property
    def dim_time(self) -> DataFrame:
        return self._get("dim_time")

    @cached_property
    def dim_station(self) -> DataFrame:
        return self._get("dim_station")

    @cached_property
    def dim_bike(self) -> DataFrame:
        return self._get("dim_bike")

    @cached_property
    def dim_user_type(self) -> DataFrame:
        return self._get("dim_user_type")

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_time": self.dim_time,
            "dim_station": self.dim_station,
            "dim_bike": self.dim_bike,
            "dim_user_type": self.dim_user_type,
            "fact_trip": self.fact,
        }


def trips_from_raw(raw: DataFrame, through: str | None = None) -> DataFrame:
    """Quarantine, clean and de-duplicate raw rows: the trip set a load keeps.

    `through` is the last column read of those in `DEDUPE_ORDER`, if not all are.
    """
    return dedupe_trips(clean_trips(raw), through=through)


def resolve_fact_keys(trips: DataFrame, dim_user_type: DataFrame) -> DataFrame:
    """Typed fact rows without fact_id: time keys by arithmetic, user type by lookup.

    The user-type dimension is a handful of categories; the join is left to
    Catalyst/AQE, which broadcasts it once its runtime size is known to be small.
    """
    ut = dim_user_type.select(F.col("user_type_name").alias("user_type"), "user_type_id")
    return trips.join(ut, "user_type", "left").select(
        F.col("trip_id").alias("source_id"),
        F.col("duration").cast("long"),
        time_key(F.col("start_time")).alias("start_time_id"),
        time_key(F.col("end_time")).alias("end_time_id"),
        F.col("start_station_id").cast("int"),
        F.col("end_station_id").cast("int"),
        F.col("bike_id").cast("int"),
        F.col("user_type_id").cast("int"),
        F.year("start_time").alias("start_year"),
        F.month("start_time").alias("start_month"),
    )


def fact_from_trips(trips: DataFrame) -> DataFrame:
    """Fact rows for reports: no surrogate ids, the user type kept by name.

    Reports join the user-type dimension only when they need its id, so most
    of them plan as one scan, one de-duplicating shuffle and one aggregate.
    Columns that the trips were narrowed by are missing here too.
    """
    columns = [
        ("trip_id", F.col("trip_id").alias("source_id")),
        ("duration", F.col("duration").cast("long")),
        ("start_time", time_key(F.col("start_time")).alias("start_time_id")),
        ("end_time", time_key(F.col("end_time")).alias("end_time_id")),
        ("start_station_id", F.col("start_station_id").cast("int")),
        ("end_station_id", F.col("end_station_id").cast("int")),
        ("bike_id", F.col("bike_id").cast("int")),
        ("user_type", F.col("user_type").alias("user_type_name")),
        ("start_time", F.year("start_time").alias("start_year")),
        ("start_time", F.month("start_time").alias("start_month")),
    ]
    return trips.select(*[column for source, column in columns if source in trips.columns])


def trips_in(fact: DataFrame) -> Column:
    """How many trips a row of the fact stands for: 1, unless trips are grouped."""
    return F.col("trips") if "trips" in fact.columns else F.lit(1)


def with_user_type_name(star: "Star") -> DataFrame:
    """The fact with a user_type_name column, joining the dimension if needed."""
    if "user_type_name" in star.fact.columns:
        return star.fact
    return star.fact.join(star.dim_user_type.select("user_type_id", "user_type_name"), "user_type_id")


def with_user_type_id(star: "Star") -> DataFrame:
    """The fact with both user_type_id and user_type_name."""
    if "user_type_id" in star.fact.columns:
        return with_user_type_name(star)
    return star.fact.join(star.dim_user_type.select("user_type_id", "user_type_name"), "user_type_name")


def build_star(raw: DataFrame, shared: bool = False, through: str | None = None) -> Star:
    """The star of a single batch load, as lazily planned DataFrames.

    With `shared`, the cleaned and de-duplicated trips are checkpointed once
    (to the session's reliable checkpoint folder), so a report that reads the
    fact and a dimension does not clean and de-duplicate the raw rows once per
    table; Spark does not reuse those identical shuffles across branches. With
    `through` as well, tables that need later columns cannot be built.

    Without it, each table de-duplicates only the columns it needs. `through`
    says which the fact needs: those of `DEDUPE_ORDER` up to this one.
    """
    if shared:
        ensure_checkpoint_dir(raw.sparkSession)
        stored = trips_from_raw(raw, through).checkpoint()

    def trips(last: str | None) -> DataFrame:
        return stored if shared else trips_from_raw(raw, last)

    return Star(
        fact=lambda: fact_from_trips(trips(through)),
        dim_time=lambda: build_dim_time(trips("end_time")),
        dim_station=lambda: load_dim_station(trips(None)),
        dim_bike=lambda: load_dim_bike(trips("model")),
        dim_user_type=lambda: load_dim_user_type(trips("user_type")),
    )


def build_station_star(raw: DataFrame, *by: Column) -> Star:
    """Fact and station dimension for reports that count trips per station.

    The fact is grouped by start and end station and the given columns of the
    fact; `trips` says how many trips a row stands for, `duration` is their total.
    Each row also keeps its best name candidates, so the dimension comes from the
    same pass over the trips, and only grouped rows are checkpointed.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    trips = trips_from_raw(raw).withColumns({"start_name": name_candidate("start"), "end_name": name_candidate("end"),
                                             "start_time_id": time_key(F.col("start_time"))})
    grouped = trips.groupBy("start_station_id", "end_station_id", *by).agg(
        F.count("*").alias("trips"), F.sum("duration").cast("long").alias("duration"),
        F.max("start_name").alias("start_name"), F.max("end_name").alias("end_name")).checkpoint()
    return Star(
        fact=lambda: grouped.drop("start_name", "end_name"),
        dim_time=None,
        dim_station=lambda: choose_station_names(
            grouped.select(F.inline(station_ends(F.col("start_name"), F.col("end_name"))))),
        dim_bike=None,
        dim_user_type=None,
    )
