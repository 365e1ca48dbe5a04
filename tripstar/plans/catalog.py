"""Ready-made queries over a folder of delivered tables.

Each function takes a Spark session and the folder holding the delivered
Parquet tables (`ridership`, `ridership_updates`, `ridership_archives`,
`calendar_days`) and returns a DataFrame. Reports over "the star of a
load" build the star lazily from the raw rows, so one report is one plan
from scan to result; the warehouse jobs (loads, merges, refreshes, exports)
live in `tripstar.plans.jobs` and write real tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.operators import analyses as A
from tripstar.operators import clean as C
from tripstar.operators import dictionary as DI
from tripstar.operators import fleet as FL
from tripstar.operators import forecast as FC
from tripstar.operators import network as NW
from tripstar.operators import reconcile as RC
from tripstar.operators import refresh as RF
from tripstar.operators import reports as R
from tripstar.operators import summaries as M
from tripstar.operators.checks import constraint_report
from tripstar.plans import jobs as J
from tripstar.plans import scheduled_export as SE
from tripstar.plans.warehouse import Warehouse
from tripstar.session import ensure_checkpoint_dir, scratch_path
from tripstar.sources import archives as AR
from tripstar.sources import export as EX
from tripstar.sources import trip_files as TF
from tripstar.operators.dedupe import dedupe_trips as _dedupe
from tripstar.operators.dedupe import repeated_trip_ids as _repeated
from tripstar.operators.dims import build_dim_time as _dim_time
from tripstar.operators.dims import load_dim_bike as _dim_bike
from tripstar.operators.dims import load_dim_station as _dim_station
from tripstar.operators.dims import load_dim_user_type as _dim_user_type
from tripstar.plans.star import Star, build_star, build_station_star, trips_from_raw
from tripstar.sources.tables import read_table

# Parameters of the fixed-parameter reports.
DETAIL_YEAR, DETAIL_MONTH = 2019, 1
RANGE_LO, RANGE_HI = "2021-03-01 00:00:00", "2021-06-01 00:00:00"
SEGMENT_YEAR = 2023
TOP_K = 10
BUSIEST_K = 5
FORECAST_PERIOD = dt.date(2024, 7, 1), dt.date(2024, 9, 30)


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ridership")


def star_of(spark: SparkSession, data_dir: str, through: str | None = None, shared: bool = False) -> Star:
    """The star of a load of `ridership`.

    `through` is the last column, in the order that de-duplication compares
    them, that a report reads from the fact; `shared` is for jobs that read all
    columns of several tables.
    """
    return build_star(raw_trips(spark, data_dir), shared, through)


def station_star(spark: SparkSession, data_dir: str, *by: Column) -> Star:
    """The same trips grouped by station pair and `by`, with station names."""
    return build_station_star(raw_trips(spark, data_dir), *by)


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    # A few rows per year: no point spreading the scan.
    return read_table(spark, data_dir, "calendar_days")


# ------------------------------------------------------------------ raw rows

def read_zipped_csv(spark, data_dir):
    return AR.read_zipped_csv(read_table(spark, data_dir, "ridership_archives"), "v2")


def read_trips_csv_v1(spark, data_dir):
    return AR.read_zipped_csv(read_table(spark, data_dir, "ridership_archives"), "v1")


def read_years(spark, data_dir):
    """All lines of the trip files of 2019 to 2023, read from the folders of these years."""
    root = scratch_path(spark, "delivered")
    TF.write_year_folders(AR.read_zipped_csv(read_table(spark, data_dir, "ridership_archives")), root)
    return TF.read_years(spark, root, EXPORT_YEARS).drop("source_file")


def preview_raw(spark, data_dir):
    return R.preview(read_table(spark, data_dir, "ridership"), 9)


def split_rejects(spark, data_dir):
    return C.split_rejects(raw_trips(spark, data_dir))[1]


def clean_trips(spark, data_dir):
    return C.clean_trips(raw_trips(spark, data_dir))


def clean_strict(spark, data_dir):
    return C.clean_strict(raw_trips(spark, data_dir))


def dedupe_trips(spark, data_dir):
    return _dedupe(C.clean_trips(raw_trips(spark, data_dir)))


def repeated_trip_ids(spark, data_dir):
    return _repeated(C.clean_trips(raw_trips(spark, data_dir)))


def standardize_timestamps(spark, data_dir):
    return C.standardize_timestamps(raw_trips(spark, data_dir))


def model_availability(spark, data_dir):
    return C.model_availability(trips_from_raw(raw_trips(spark, data_dir)))


def quality_report(spark, data_dir):
    return C.quality_report(raw_trips(spark, data_dir))


def filter_time_range(spark, data_dir):
    return R.filter_time_range(trips_from_raw(raw_trips(spark, data_dir)), RANGE_LO, RANGE_HI)


# ---------------------------------------------------------------- dimensions

def build_dim_time(spark, data_dir):
    return _dim_time(trips_from_raw(raw_trips(spark, data_dir), "end_time"))


def load_dim_station(spark, data_dir):
    return _dim_station(trips_from_raw(raw_trips(spark, data_dir))).select("station_id", "station_name")


def load_dim_bike(spark, data_dir):
    return _dim_bike(trips_from_raw(raw_trips(spark, data_dir), "model")).select("bike_id", "model")


def load_dim_user_type(spark, data_dir):
    return _dim_user_type(trips_from_raw(raw_trips(spark, data_dir), "user_type"))


# ----------------------------------------------------------------- summaries

def time_trip(spark, data_dir):
    return M.time_trip(star_of(spark, data_dir, "start_time"))


def time_duration(spark, data_dir):
    return M.time_duration(star_of(spark, data_dir, "duration"))


def station_trip(spark, data_dir):
    return M.station_trip(station_star(spark, data_dir))


def station_route(spark, data_dir):
    return M.station_route(station_star(spark, data_dir))


def bike_trip_duration(spark, data_dir):
    return M.bike_trip_duration(star_of(spark, data_dir, "bike_id"))


def user_segmentation(spark, data_dir):
    return M.user_segmentation(star_of(spark, data_dir, "user_type"))


def temporal_summary(spark, data_dir):
    return M.temporal_summary(star_of(spark, data_dir, "duration"))


def station_summary(spark, data_dir):
    return M.station_summary(station_star(spark, data_dir))


def user_summary(spark, data_dir):
    return M.user_summary(star_of(spark, data_dir, "user_type"))


# ------------------------------------------------------------------- reports

def trips_by_year(spark, data_dir):
    return R.trips_by_year(M.time_trip(star_of(spark, data_dir, "start_time")))


def top_routes(spark, data_dir):
    return R.top_routes(M.station_route(station_star(spark, data_dir)), TOP_K)


def top_routes_with_round_trips(spark, data_dir):
    return R.top_routes(M.station_route(station_star(spark, data_dir)), TOP_K, round_trips=True)


def top_bikes(spark, data_dir):
    return R.top_bikes(M.bike_trip_duration(star_of(spark, data_dir, "bike_id")), TOP_K)


def segments_by_year(spark, data_dir):
    return R.segments_by_year(M.user_segmentation(star_of(spark, data_dir, "user_type")))


def segments_in_year(spark, data_dir):
    return R.segments_by_year(M.user_segmentation(star_of(spark, data_dir, "user_type")), SEGMENT_YEAR)


def yearly_profile(spark, data_dir):
    return R.yearly_profile(M.temporal_summary(star_of(spark, data_dir, "duration")))


def monthly_profile(spark, data_dir):
    return R.monthly_profile(M.temporal_summary(star_of(spark, data_dir, "duration")))


def hourly_profile(spark, data_dir):
    return R.hourly_profile(M.temporal_summary(star_of(spark, data_dir, "duration")))


def start_station_profile(spark, data_dir):
    return R.start_station_profile(M.station_summary(station_star(spark, data_dir)))


def user_profile(spark, data_dir):
    return R.user_profile(M.user_summary(star_of(spark, data_dir, "user_type")))


def hourly_series(spark, data_dir):
    return R.hourly_series(M.time_trip(star_of(spark, data_dir, "start_time")))


def trip_details(spark, data_dir):
    return R.trip_details(star_of(spark, data_dir, shared=True), DETAIL_YEAR, DETAIL_MONTH)


# ------------------------------------------------------------------ analyses

def daily_volume(spark, data_dir):
    return A.daily_volume(star_of(spark, data_dir, "duration"))


def hourly_volume(spark, data_dir):
    return A.volume_over_time(star_of(spark, data_dir, "duration"), "hour")


def yearly_volume(spark, data_dir):
    return A.volume_over_time(star_of(spark, data_dir, "duration"), "year")


def monthly_volume(spark, data_dir):
    return A.monthly_volume(star_of(spark, data_dir, "duration"))


def seasonal_volume(spark, data_dir):
    return A.seasonal_volume(star_of(spark, data_dir, "duration"))


def busiest_hours(spark, data_dir):
    return A.busiest_hours(star_of(spark, data_dir, "start_time"), BUSIEST_K)


def weekday_vs_weekend(spark, data_dir):
    return A.weekday_vs_weekend(star_of(spark, data_dir, "duration"))


def weekday_vs_weekend_by_user_type(spark, data_dir):
    return A.weekday_vs_weekend(star_of(spark, data_dir, "user_type"), by_user_type=True)


def event_day_lift(spark, data_dir):
    return A.event_day_lift(star_of(spark, data_dir, "start_time"), calendar(spark, data_dir))


def station_rank(spark, data_dir):
    return A.station_rank(station_star(spark, data_dir, F.year("start_time").alias("start_year")))


def peak_congestion(spark, data_dir):
    return A.peak_congestion(station_star(spark, data_dir, A.in_rush_hour().alias("rush")))


def seasonal_station_shift(spark, data_dir):
    return A.seasonal_station_shift(star_of(spark, data_dir, "end_station_id"))


def user_type_share(spark, data_dir):
    return A.user_type_share(star_of(spark, data_dir, "user_type"))


def holiday_duration(spark, data_dir):
    return A.holiday_duration(star_of(spark, data_dir, "user_type"), calendar(spark, data_dir))


def bike_relocations(spark, data_dir):
    return FL.bike_relocations(star_of(spark, data_dir, "bike_id"))


def station_hourly_balance(spark, data_dir):
    return FL.station_hourly_balance(star_of(spark, data_dir, "end_station_id"))


def station_gaps(spark, data_dir):
    days = (F.to_date(f"{side}_time").alias(f"{side}_day") for side in ("start", "end"))
    return FL.station_gaps(station_star(spark, data_dir, *days))


def fleet_in_use(spark, data_dir):
    return FL.fleet_in_use(trips_from_raw(raw_trips(spark, data_dir), "end_time"))


def station_connectivity(spark, data_dir):
    return NW.station_connectivity(station_star(spark, data_dir))


def forecast_station_demand(spark, data_dir):
    """Expected against actual trip starts per station and day of the third quarter of 2024."""
    starts = FC.daily_starts(star_of(spark, data_dir, "start_station_id").fact)
    ensure_checkpoint_dir(spark)
    return FC.forecast_station_demand(starts.checkpoint(), *FORECAST_PERIOD)


def station_name_history(spark, data_dir):
    return FL.station_name_history(trips_from_raw(raw_trips(spark, data_dir)))


# ------------------------------------------------------- changes of a batch

def classify_batch_changes(spark, data_dir):
    loaded = trips_from_raw(raw_trips(spark, data_dir))
    batch = trips_from_raw(read_table(spark, data_dir, "ridership_updates"))
    return RF.classify_trip_changes(loaded, batch)


def fact_change_set(spark, data_dir):
    loaded = trips_from_raw(raw_trips(spark, data_dir))
    batch = trips_from_raw(read_table(spark, data_dir, "ridership_updates"))
    return RF.trip_change_set(loaded, batch)


# ---------------------------------------------------------- warehouse jobs
# Each job writes a fresh warehouse under the session's checkpoint folder
# and returns what it stored, read back.

FIRST_BATCH_AT = dt.datetime(2024, 10, 1)
UPDATE_BATCH_AT = dt.datetime(2024, 11, 1)
REDATED_BATCH_AT = dt.datetime(2024, 12, 1)
MERGE_SUMMARIES = ["time_trip", "station_route"]  # stored before the merges below
EXPORT_YEARS = [2019, 2020, 2021, 2022, 2023]
BACKFILL_YEARS = [2019, 2020, 2021, 2022, 2023, 2024]
STRICT_YEARS = [2019, 2020, 2021, 2022, 2023]


def new_warehouse(spark: SparkSession, layout: str = "v2") -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"), layout)


def loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    wh = new_warehouse(spark)
    J.run_batch(wh, raw_trips(spark, data_dir), at=FIRST_BATCH_AT, batch_id="initial")
    return wh


def merged_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """ridership loaded, its incremental summaries stored, then ridership_updates merged."""
    wh = loaded_warehouse(spark, data_dir)
    J.refresh_complete(wh, MERGE_SUMMARIES)
    J.merge_batch(wh, read_table(spark, data_dir, "ridership_updates"), at=UPDATE_BATCH_AT, batch_id="updates")
    return wh


def load_trips(spark, data_dir):
    return loaded_warehouse(spark, data_dir).read("fact_trip")


def merge_update_batch(spark, data_dir):
    return merged_warehouse(spark, data_dir).read("fact_trip")


def backfill_years(spark, data_dir):
    wh = new_warehouse(spark)
    J.backfill(wh, raw_trips(spark, data_dir), BACKFILL_YEARS, at=FIRST_BATCH_AT)
    return wh.read("fact_trip")


def load_trips_strict(spark, data_dir):
    wh = new_warehouse(spark, "v1")
    J.run_strict(wh, raw_trips(spark, data_dir), STRICT_YEARS, at=FIRST_BATCH_AT)
    return wh.read("fact_trip").drop("start_year", "start_month")


def refresh_summaries_complete(spark, data_dir):
    wh = loaded_warehouse(spark, data_dir)
    stored = J.refresh_complete(wh)
    parts = []
    for name, df in stored.items():
        measure = "trips_started" if name == "station_trip" else "trip_count"
        parts.append(df.agg(F.count(F.lit(1)).alias("groups"), F.sum(measure).cast("long").alias("trips"))
                     .select(F.lit(name).alias("summary_name"), "groups", "trips"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_summaries_incremental(spark, data_dir):
    return merged_warehouse(spark, data_dir).read_summary("station_route").select(
        "start_station_id", "start_station_name", "end_station_id", "end_station_name", "trip_count")


def export_monthly_csv(spark, data_dir):
    star = star_of(spark, data_dir, "user_type", shared=True)
    fact = star.fact.join(star.dim_user_type.select("user_type_id", "user_type_name"), "user_type_name")
    out = scratch_path(spark, "export")
    EX.export_fact_monthly(fact, f"{out}/trips", EXPORT_YEARS)
    EX.export_time_monthly(star.dim_time, fact, f"{out}/time", EXPORT_YEARS)
    return EX.read_fact_export(spark, f"{out}/trips")


def export_dimensions_csv(spark, data_dir):
    star = star_of(spark, data_dir, shared=True)
    out = scratch_path(spark, "export")
    EX.export_dimension(star.dim_station.select("station_id", "station_name"), f"{out}/station",
                        ["station_name", "station_id"])
    EX.export_dimension(star.dim_bike.select("bike_id", "model"), f"{out}/bike", ["bike_id"])
    EX.export_dimension(star.dim_user_type, f"{out}/user_type", ["user_type_id"])
    return EX.read_numbered_csv(spark, f"{out}/station", EX.STATION_EXPORT_SCHEMA)


def refresh_export(spark, data_dir):
    """The monthly trip files after a load and two merged deliveries, each followed by an export of what changed."""
    wh, out = loaded_warehouse(spark, data_dir), scratch_path(spark, "export")
    SE.refresh_export(wh, out)
    for table, at in (("ridership_updates", UPDATE_BATCH_AT), ("ridership_redated", REDATED_BATCH_AT)):
        J.merge_batch(wh, read_table(spark, data_dir, table), at=at, batch_id=table)
        SE.refresh_export(wh, out)
    return SE.read_export(spark, out)


def validate_warehouse(spark, data_dir):
    return constraint_report(J.load_star_tables(loaded_warehouse(spark, data_dir)))


def describe_tables(spark, data_dir):
    return DI.describe_tables(loaded_warehouse(spark, data_dir))


def describe_columns(spark, data_dir):
    return DI.describe_columns(loaded_warehouse(spark, data_dir))


def table_freshness(spark, data_dir):
    return DI.table_freshness(merged_warehouse(spark, data_dir))


def quarantine_report(spark, data_dir):
    wh = new_warehouse(spark)
    J.run_batch(wh, raw_trips(spark, data_dir), at=FIRST_BATCH_AT, batch_id="initial")
    J.run_batch(wh, read_table(spark, data_dir, "ridership_updates"), at=UPDATE_BATCH_AT, batch_id="updates")
    return DI.quarantine_report(wh)


def storage_report(spark, data_dir):
    return DI.storage_report(loaded_warehouse(spark, data_dir))


def storage_report_after_merge(spark, data_dir):
    """Storage after two revised deliveries; the second empties two months of trips."""
    wh = loaded_warehouse(spark, data_dir)
    for table, at in (("ridership_updates", UPDATE_BATCH_AT), ("ridership_redated", REDATED_BATCH_AT)):
        J.merge_batch(wh, read_table(spark, data_dir, table), at=at, batch_id=table)
    return DI.storage_report(wh)


def reconcile_load(spark, data_dir):
    """What became of every delivered line, per trip file."""
    return RC.reconcile_load(raw_trips(spark, data_dir), loaded_warehouse(spark, data_dir).read("fact_trip"))


def load_archives(spark, data_dir):
    """The fact after unpacking and loading all zipped archives, with the rider category by name."""
    wh = new_warehouse(spark)
    J.load_archives(wh, read_table(spark, data_dir, "ridership_archives"), scratch_path(spark, "unpacked"), FIRST_BATCH_AT)
    return wh.read("fact_trip").join(wh.read("dim_user_type"), "user_type_id").select(
        "fact_id", "source_id", "duration", "start_time_id", "end_time_id", "start_station_id", "end_station_id",
        "bike_id", "user_type_name", "start_year", "start_month")


def rebuild_warehouse(spark, data_dir):
    """The fact of a warehouse that was emptied and loaded anew with another delivery."""
    wh = loaded_warehouse(spark, data_dir)
    J.refresh_complete(wh)
    wh.recreate(list(M.STORED_SUMMARIES), UPDATE_BATCH_AT)
    J.run_batch(wh, read_table(spark, data_dir, "ridership_updates"), at=UPDATE_BATCH_AT, batch_id="initial")
    J.refresh_complete(wh)
    return wh.read("fact_trip")


def refresh_all_after_merge(spark, data_dir):
    """All rows of the five stored summaries after a revised delivery was merged."""
    wh = loaded_warehouse(spark, data_dir)
    J.refresh_complete(wh)
    J.merge_batch(wh, read_table(spark, data_dir, "ridership_updates"), at=UPDATE_BATCH_AT, batch_id="updates")
    return M.summary_members({name: wh.read_summary(name) for name in M.STORED_SUMMARIES})


def withdraw_delivery(spark, data_dir):
    """All trips, with names, after a merged delivery was withdrawn and the one after it merged again."""
    wh = loaded_warehouse(spark, data_dir)
    J.refresh_complete(wh, MERGE_SUMMARIES)
    later = {"ridership_updates": UPDATE_BATCH_AT, "ridership_redated": REDATED_BATCH_AT}
    for table, at in later.items():
        J.merge_batch(wh, read_table(spark, data_dir, table), at=at, batch_id=table, backup=True)
    for table in J.withdraw_batch(wh, "ridership_updates"):
        J.merge_batch(wh, read_table(spark, data_dir, table), at=later[table], batch_id=table, backup=True)
    return R.named_trips(J.warehouse_star(wh))
