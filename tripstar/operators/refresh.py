"""Change classification, change sets and incremental summary refresh.

A revised delivery is compared with what is loaded: each batch row is an
insert (unknown key), an update (a compared column differs) or unchanged.
The change set holds the old image of every updated row with sign -1 and
the new image of every inserted or updated row with sign +1, so summing
signed counts over any grouping turns the old summary into the new one.
Incremental refresh adds those signed counts and durations to the stored summary groups
and drops groups that reach zero; it must equal a complete recompute.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.functions.timekeys import hour_key_parts, time_key
from tripstar.operators.merge import INSERT, UNCHANGED, UPDATE, differs
from tripstar.operators.summaries import attach_route_names, station_names, with_mean
from tripstar.plans.star import Star

# Trip columns whose change makes a re-sent trip an update (names and model are not compared).
TRIP_COMPARE = ["duration", "start_time", "end_time", "start_station_id", "end_station_id", "bike_id", "user_type"]
# The same comparison on fact rows: minute keys stand for the times, the dimension id for the name.
FACT_COMPARE = ["duration", "start_time_id", "end_time_id", "start_station_id", "end_station_id",
                "bike_id", "user_type_id"]


def classify_changes(existing: DataFrame, batch: DataFrame, key: str, compare: list[str],
                     period: tuple | None = None) -> DataFrame:
    """Batch rows with `change` (insert, update, unchanged), `moved` and `_old_*` values.

    `period` is a pair of functions giving the (year, month) columns of a row
    (given a column-name prefix), used to flag updates that change month.
    """
    olds = [c for c in existing.columns if c != key]
    e = existing.select(key, *[F.col(c).alias(f"_old_{c}") for c in olds], F.lit(True).alias("_known"))
    j = batch.join(e, key, "left")
    changed = differs([F.col(c) for c in compare], [F.col(f"_old_{c}") for c in compare])
    change = F.when(F.col("_known").isNull(), INSERT).when(changed, UPDATE).otherwise(UNCHANGED)
    j = j.withColumn("change", change)
    if period is not None:
        new_p, old_p = period("") , period("_old_")
        moved = (F.col("change") == UPDATE) & differs(new_p, old_p)
    else:
        moved = F.lit(False)
    return j.withColumn("moved", moved)


def trip_period(prefix: str):
    t = F.col(f"{prefix}start_time")
    return [F.year(t), F.month(t)]


def fact_period(prefix: str):
    return [F.col(f"{prefix}start_year"), F.col(f"{prefix}start_month")]


def classify_trip_changes(fact_trips: DataFrame, batch_trips: DataFrame) -> DataFrame:
    """Per batch trip: trip_id, change and moved, against the trips the fact holds."""
    existing = fact_trips.select("trip_id", *TRIP_COMPARE)
    c = classify_changes(existing, batch_trips, "trip_id", TRIP_COMPARE, trip_period)
    return c.select("trip_id", "change", "moved")


CHANGE_COLUMNS = ["duration", "start_time_id", "end_time_id", "start_station_id", "end_station_id",
                  "bike_id", "user_type"]


def trip_change_set(fact_trips: DataFrame, batch_trips: DataFrame) -> DataFrame:
    """Signed old and new images of the trips a batch inserts or updates."""
    existing = fact_trips.select("trip_id", *TRIP_COMPARE)
    c = classify_changes(existing, batch_trips, "trip_id", TRIP_COMPARE, trip_period)

    def image(prefix: str) -> list[Column]:
        return [
            F.col(f"{prefix}duration").cast("long"), time_key(F.col(f"{prefix}start_time")),
            time_key(F.col(f"{prefix}end_time")), F.col(f"{prefix}start_station_id").cast("int"),
            F.col(f"{prefix}end_station_id").cast("int"), F.col(f"{prefix}bike_id").cast("int"),
            F.col(f"{prefix}user_type"),
        ]

    return signed_images(c, "trip_id", CHANGE_COLUMNS, image)


def signed_images(classified: DataFrame, key: str, columns: list[str], image) -> DataFrame:
    """The new image (+1) of each inserted or updated row and the old one (-1) of each updated row.

    Both come from one pass over the classified rows. `image` gives the columns of an image by their prefix.
    """
    def signed(sign: int, prefix: str) -> Column:
        return F.struct(F.lit(sign).alias("sign"), *[x.alias(c) for x, c in zip(image(prefix), columns, strict=True)])

    new, old = signed(1, ""), signed(-1, "_old_")
    images = F.when(F.col("change") == UPDATE, F.array(new, old)).when(F.col("change") == INSERT, F.array(new))
    return classified.select(F.col(key).alias("trip_id"), F.inline(images))


def fact_change_set(classified: DataFrame, user_types: DataFrame) -> DataFrame:
    """Change-log rows from classified fact rows (see `classify_changes` on FACT_COMPARE)."""
    images = signed_images(classified, "source_id", FACT_COMPARE, lambda prefix: [F.col(f"{prefix}{c}") for c in FACT_COMPARE])
    names = user_types.select("user_type_id", F.col("user_type_name").alias("user_type"))
    return images.join(names, "user_type_id", "left")


def apply_deltas(stored: DataFrame, deltas: DataFrame, grain: list[str], measures: list[str]) -> DataFrame:
    """Stored groups plus signed deltas; groups left without trips disappear."""
    both = stored.select(*grain, *measures).unionByName(deltas.select(*grain, *measures))
    sums = both.groupBy(*grain).agg(*[F.sum(m).cast("long").alias(m) for m in measures])
    trips = reduce(Column.__or__, [F.col(m) != 0 for m in measures if m != "total_duration"])
    return sums.filter(trips)


TIME_GRAIN = ["year", "quarter", "month", "day", "week", "weekday", "hour"]


def trips_and_seconds() -> list[Column]:
    return [F.sum("sign").alias("trip_count"), F.sum(F.col("sign") * F.col("duration")).alias("total_duration")]


def refresh_time_trip(stored: DataFrame, changes: DataFrame, star: Star) -> DataFrame:
    per_hour = changes.groupBy((F.col("start_time_id") / 100).cast("long").alias("hk")).agg(F.sum("sign").alias("trip_count"))
    parts = hour_key_parts(F.col("hk"))
    deltas = per_hour.select(*[parts[c].alias(c) for c in TIME_GRAIN], "trip_count")
    return apply_deltas(stored, deltas, TIME_GRAIN, ["trip_count"])


def refresh_station_trip(stored: DataFrame, changes: DataFrame, star: Star) -> DataFrame:
    none = F.lit(0).cast("int")
    ends = F.array(*[
        F.struct(F.col(f"{side}_station_id").alias("station_id"), s.alias("trips_started"), e.alias("trips_ended"))
        for side, s, e in (("start", F.col("sign"), none), ("end", none, F.col("sign")))])
    measures = ["trips_started", "trips_ended"]
    deltas = changes.select(F.inline(ends)).groupBy("station_id").agg(*[F.sum(m).alias(m) for m in measures])
    counts = apply_deltas(stored, deltas, ["station_id"], measures)
    return counts.join(station_names(star), "station_id").select("station_id", "station_name", *measures)


def refresh_station_route(stored: DataFrame, changes: DataFrame, star: Star) -> DataFrame:
    grain = ["start_station_id", "end_station_id"]
    counts = apply_deltas(stored, changes.groupBy(*grain).agg(F.sum("sign").alias("trip_count")), grain, ["trip_count"])
    return attach_route_names(counts, star).select(
        "start_station_id", "start_station_name", "end_station_id", "end_station_name", "trip_count")


def refresh_bikes(stored: DataFrame, changes: DataFrame, star: Star) -> DataFrame:
    deltas = changes.groupBy("bike_id").agg(*trips_and_seconds())
    return with_mean(apply_deltas(stored, deltas, ["bike_id"], ["trip_count", "total_duration"]))


def refresh_segments(stored: DataFrame, changes: DataFrame, star: Star) -> DataFrame:
    grain = ["user_type_id", "year"]
    year = (F.col("start_time_id") / 100_000_000).cast("int").alias("year")
    deltas = changes.groupBy("user_type_id", year).agg(*trips_and_seconds())
    totals = apply_deltas(stored, deltas, grain, ["trip_count", "total_duration"])
    return with_mean(totals.join(star.dim_user_type, "user_type_id")).select(
        "user_type_id", "user_type_name", "year", "trip_count", "total_duration", "avg_trip_duration")


# How each stored summary follows a change set: (stored rows, changes, current star) -> new rows.
REFRESH = {
    "time_trip": refresh_time_trip,
    "station_trip": refresh_station_trip,
    "station_route": refresh_station_route,
    "bike_trip_duration": refresh_bikes,
    "user_segmentation": refresh_segments,
}
