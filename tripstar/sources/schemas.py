"""Raw trip layouts and the declared field widths.

Trip files carry every field as text, in this file order. The v2 layout has
eleven fields (model appears from February 2024); the older v1 layout stops
after user_type.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

# Trip fields in file order (station id comes before the time on each end).
TRIP_FIELDS = [
    "trip_id",
    "trip_duration",
    "start_station_id",
    "start_time",
    "start_station_name",
    "end_station_id",
    "end_time",
    "end_station_name",
    "bike_id",
    "user_type",
    "model",
]
TRIP_FIELDS_V1 = TRIP_FIELDS[:10]

# Declared widths in UTF-8 bytes; a longer field sends its row to quarantine.
FIELD_WIDTHS = {
    "trip_id": 15,
    "trip_duration": 15,
    "start_station_id": 15,
    "start_time": 50,
    "start_station_name": 100,
    "end_station_id": 15,
    "end_time": 50,
    "end_station_name": 100,
    "bike_id": 15,
    "user_type": 50,
    "model": 50,
}

# Raw rows as staged: the trip fields plus the path of the delivered file.
RAW_COLUMNS = TRIP_FIELDS + ["source_file"]


def text_schema(fields: list[str]) -> StructType:
    return StructType([StructField(f, StringType(), True) for f in fields])


RAW_TRIP_SCHEMA = text_schema(TRIP_FIELDS)
RAW_TRIP_SCHEMA_V1 = text_schema(TRIP_FIELDS_V1)
RAW_STAGED_SCHEMA = text_schema(RAW_COLUMNS)
