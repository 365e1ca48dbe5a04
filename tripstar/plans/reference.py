"""Independent DuckDB SQL for the reports, used to test the Spark operators.

`star_reference.sql` derives the cleaned trips, the star and its dimensions
from the delivered `ridership` table with plain SQL; each query's own SQL body
(a constant beside its Spark code) is appended to it. Tests run both sides on
the same Parquet tables and compare the results as multisets.
"""

from __future__ import annotations

from importlib.resources import files

from tripstar.operators import analyses as A
from tripstar.operators import clean as C
from tripstar.operators import dedupe as D
from tripstar.operators import dims as DM
from tripstar.operators import fleet as FL
from tripstar.operators import forecast as FC
from tripstar.operators import reconcile as RC
from tripstar.operators import reports as R
from tripstar.operators import summaries as M


def star_sql() -> str:
    return files("tripstar.plans").joinpath("star_reference.sql").read_text()


def with_star(body: str) -> str:
    """A complete DuckDB query: the star's CTE chain followed by `body`."""
    return star_sql() + "\n" + body


def reference_queries() -> dict[str, str]:
    """Reference SQL per query name, over views named after the delivered tables."""
    bodies = {
        "split_rejects": C.SPLIT_REJECTS_SQL,
        "clean_trips": C.CLEAN_TRIPS_SQL,
        "clean_strict": C.CLEAN_STRICT_SQL,
        "standardize_timestamps": C.STANDARDIZE_TIMESTAMPS_SQL,
        "model_availability": C.MODEL_AVAILABILITY_SQL,
        "quality_report": C.QUALITY_REPORT_SQL,
        "dedupe_trips": D.DEDUPE_TRIPS_SQL,
        "repeated_trip_ids": D.REPEATED_TRIP_IDS_SQL,
        "build_dim_time": DM.BUILD_DIM_TIME_SQL,
        "load_dim_station": DM.LOAD_DIM_STATION_SQL,
        "load_dim_bike": DM.LOAD_DIM_BIKE_SQL,
        "load_dim_user_type": DM.LOAD_DIM_USER_TYPE_SQL,
        "time_trip": M.TIME_TRIP_SQL,
        "time_duration": M.TIME_DURATION_SQL,
        "station_trip": M.STATION_TRIP_SQL,
        "station_route": M.STATION_ROUTE_SQL,
        "bike_trip_duration": M.BIKE_TRIP_DURATION_SQL,
        "user_segmentation": M.USER_SEGMENTATION_SQL,
        "temporal_summary": M.TEMPORAL_SUMMARY_SQL,
        "station_summary": M.STATION_SUMMARY_SQL,
        "user_summary": M.USER_SUMMARY_SQL,
        "trips_by_year": R.TRIPS_BY_YEAR_SQL,
        "top_routes": R.TOP_ROUTES_SQL,
        "top_routes_with_round_trips": R.TOP_ROUTES_WITH_ROUND_TRIPS_SQL,
        "top_bikes": R.TOP_BIKES_SQL,
        "segments_by_year": R.SEGMENTS_BY_YEAR_SQL,
        "segments_in_year": R.SEGMENTS_IN_YEAR_SQL,
        "yearly_profile": R.YEARLY_PROFILE_SQL,
        "monthly_profile": R.MONTHLY_PROFILE_SQL,
        "hourly_profile": R.HOURLY_PROFILE_SQL,
        "start_station_profile": R.START_STATION_PROFILE_SQL,
        "user_profile": R.USER_PROFILE_SQL,
        "hourly_series": R.HOURLY_SERIES_SQL,
        "trip_details": R.TRIP_DETAILS_SQL,
        "filter_time_range": R.FILTER_TIME_RANGE_SQL,
        "daily_volume": A.DAILY_VOLUME_SQL,
        "monthly_volume": A.MONTHLY_VOLUME_SQL,
        "hourly_volume": A.HOURLY_VOLUME_SQL,
        "yearly_volume": A.YEARLY_VOLUME_SQL,
        "seasonal_volume": A.SEASONAL_VOLUME_SQL,
        "busiest_hours": A.BUSIEST_HOURS_SQL,
        "weekday_vs_weekend": A.WEEKDAY_VS_WEEKEND_SQL,
        "weekday_vs_weekend_by_user_type": A.WEEKDAY_VS_WEEKEND_BY_USER_TYPE_SQL,
        "event_day_lift": A.EVENT_DAY_LIFT_SQL,
        "station_rank": A.STATION_RANK_SQL,
        "peak_congestion": A.PEAK_CONGESTION_SQL,
        "seasonal_station_shift": A.SEASONAL_STATION_SHIFT_SQL,
        "user_type_share": A.USER_TYPE_SHARE_SQL,
        "holiday_duration": A.HOLIDAY_DURATION_SQL,
        "bike_relocations": FL.BIKE_RELOCATIONS_SQL,
        "station_hourly_balance": FL.STATION_HOURLY_BALANCE_SQL,
        "station_gaps": FL.STATION_GAPS_SQL,
        "fleet_in_use": FL.FLEET_IN_USE_SQL,
        "forecast_station_demand": FC.FORECAST_STATION_DEMAND_SQL,
        "station_name_history": FL.STATION_NAME_HISTORY_SQL,
        "reconcile_load": RC.RECONCILE_LOAD_SQL,
    }
    return {name: with_star(body) for name, body in bodies.items()}
