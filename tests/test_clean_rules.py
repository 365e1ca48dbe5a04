"""One hand-written raw row per cleaning rule and per edge case of the trip format.

All rows are made up for the test; station names and ids are invented.
"""

import datetime as dt

import pytest

from tripstar.operators.clean import (
    clean_strict,
    clean_trips,
    quality_report,
    split_rejects,
    standardize_timestamps,
)
from tripstar.operators.dedupe import dedupe_trips
from tripstar.operators.dims import build_dim_time
from tripstar.operators.summaries import time_trip
from tripstar.plans.star import build_star
from tripstar.sources.schemas import RAW_STAGED_SCHEMA

GOOD = {
    "trip_id": "1000000001", "trip_duration": "600", "start_station_id": "7001",
    "start_time": "06/01/2021 08:00", "start_station_name": "Alpha St / Beta Ave",
    "end_station_id": "7002", "end_time": "06/01/2021 08:10", "end_station_name": "Gamma Rd",
    "bike_id": "123", "user_type": "Annual Member", "model": None, "source_file": "2021/Ridership-2021-06.csv",
}


def raw(spark, *changes):
    rows = []
    for i, ch in enumerate(changes):
        r = dict(GOOD, trip_id=str(1000000001 + i))
        r.update(ch)
        rows.append(tuple(r[c] for c in RAW_STAGED_SCHEMA.fieldNames()))
    return spark.createDataFrame(rows, RAW_STAGED_SCHEMA)


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_width_rejects_and_reason(spark):
    df = raw(spark, {"start_station_name": "x" * 101}, {"end_station_name": "é" * 51}, {"model": ""})
    ok, bad = split_rejects(df)
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons == ["end_station_name", "start_station_name"]  # é is 2 bytes: 102 > 100
    assert ok.count() + bad.count() == df.count()


@pytest.mark.parametrize("change", [
    {"trip_id": None}, {"end_station_id": None}, {"start_time": ""},
    {"start_station_id": "NULL"},
    {"trip_duration": "abc"}, {"start_time": "2021-03-01 10:00"}, {"start_time": "02/30/2021 10:00"},
    {"start_time": "13/01/2021 10:00"}, {"start_time": "1/5/2021 8:07"}, {"trip_id": "123456789012"},
    {"trip_duration": "-5"}, {"trip_duration": "0"}, {"trip_duration": "123456789"},
    {"start_time": "06/01/2021 08:00\n"},
])
def test_dropped_rows(spark, change):
    assert clean_trips(raw(spark, change)).count() == 0


def test_repairs(spark):
    df = raw(spark,
             {"end_time": None, "trip_duration": "119.5", "start_time": "12/31/2019 23:59"},
             {"end_time": "n/a", "start_station_name": None},
             {"user_type": "  Casual Member  ", "bike_id": "B12"},
             {"user_type": None, "bike_id": None, "model": "ICONIC"},
             {"trip_duration": "0.4"}, {"trip_duration": "12.5"},
             {"end_time": "06/01/2021 07:00", "end_station_name": "NULL"})
    rows = {r.trip_id: r for r in clean_trips(df).collect()}
    a, b, c, d, e, f, g = (rows[1000000001 + i] for i in range(7))
    assert a.end_time == dt.datetime(2020, 1, 1, 0, 0) and a.duration == 120
    assert b.end_time == dt.datetime(2021, 6, 1, 8, 10) and b.start_station_name == "UNKNOWN"
    assert c.user_type == "Casual Member" and c.bike_id == -1
    assert d.user_type == "UNKNOWN" and d.bike_id == -1 and d.model == "ICONIC"
    assert e.duration == 0 and f.duration == 13
    assert g.end_time == dt.datetime(2021, 6, 1, 7, 0)  # a valid end before the start stays
    assert g.end_station_name == "NULL"
    assert a.model == "UNKNOWN"


def test_dst_gap_minute_is_not_shifted(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
    try:
        trips = dedupe_trips(clean_trips(raw(spark, {"start_time": "03/10/2019 02:30",
                                                     "end_time": "03/10/2019 02:45"})))
        keys = {r.time_id for r in build_dim_time(trips).collect()}
        assert keys == {201903100230, 201903100245}
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)


def test_iso_week_beside_calendar_year(spark):
    trips = dedupe_trips(clean_trips(raw(spark, {"start_time": "01/01/2021 00:00", "end_time": "01/01/2021 00:10"})))
    r = [x for x in build_dim_time(trips).collect() if x.time_id == 202101010000][0]
    assert (r.year, r.week, r.weekday) == (2021, 53, 6)


def test_year_end_trip_counts_in_start_year(spark):
    star = build_star(raw(spark, {"start_time": "12/31/2019 23:59", "trip_duration": "119", "end_time": None}))
    r = one(time_trip(star))
    assert (r.year, r.month, r.day, r.hour, r.trip_count) == (2019, 12, 31, 23, 1)
    assert one(star.fact).end_time_id == 202001010000


def test_strict_accepts_unpadded_and_repairs_nothing(spark):
    df = raw(spark, {"start_time": "1/1/2019 0:08", "end_time": "1/1/2019 0:20"},
             {"user_type": None}, {"bike_id": "B12"}, {"end_time": "n/a"})
    rows = clean_strict(df).collect()
    assert [r.start_time for r in rows] == [dt.datetime(2019, 1, 1, 0, 8)]
    assert clean_trips(df).count() == 3


def test_standardize_forms(spark):
    df = raw(spark, {"start_time": "1/5/2019 8:07", "end_time": "2019-01-05 08:09:59"},
             {"start_time": " 01/05/2019 08:07", "end_time": "02/30/2021 10:00"},
             {"start_time": "03/10/2019 02:30:61"})
    got = {r.text: r.ts for r in standardize_timestamps(df).collect()}
    assert got["1/5/2019 8:07"] == dt.datetime(2019, 1, 5, 8, 7)
    assert got["2019-01-05 08:09:59"] == dt.datetime(2019, 1, 5, 8, 9)
    assert got[" 01/05/2019 08:07"] is None
    assert got["02/30/2021 10:00"] is None
    assert got["03/10/2019 02:30:61"] is None


def test_quality_report_accounts_for_every_row(spark):
    df = raw(spark, {"start_station_name": "x" * 101}, {"trip_id": None}, {"start_station_id": "NULL"},
             {"trip_duration": "abc"}, {"trip_duration": "0"}, {"end_time": None, "bike_id": "B1"},
             {"trip_duration": "7.5", "start_station_name": None, "end_station_name": None}, {})
    rep = {r.rule: r.rows for r in quality_report(df).collect()}
    assert len(rep) == 11
    assert rep["width"] == rep["null_key"] == rep["null_text_station"] == rep["malformed"] == 1
    assert rep["nonpositive"] == 1
    assert rep["end_time_imputed"] == 1 and rep["bike_id_defaulted"] == 1
    assert rep["station_name_filled"] == 1 and rep["duration_rounded"] == 1
    assert rep["model_filled"] == 3
    dropped = sum(rep[r] for r in ["width", "null_key", "null_text_station", "malformed", "nonpositive"])
    assert dropped + clean_trips(df).count() == df.count()


def test_exact_rounded_mean(spark):
    from tripstar.operators.summaries import bike_trip_duration
    changes = [{"trip_duration": "2", "bike_id": "5"}] + [{"trip_duration": "1", "bike_id": "5"}] * 199
    r = one(bike_trip_duration(build_star(raw(spark, *changes))))
    assert r.trip_count == 200 and r.avg_trip_duration == 1.01


def test_dedupe_prefers_latest_start_then_greatest(spark):
    df = raw(spark, {"trip_id": "1", "trip_duration": "100"},
             {"trip_id": "1", "trip_duration": "200"},
             {"trip_id": "1", "trip_duration": "50", "start_time": "06/01/2021 09:00"},
             {"trip_id": "2"}, {"trip_id": "2", "source_file": "2021/Ridership-2021-07.csv"})
    rows = {r.trip_id: r for r in dedupe_trips(clean_trips(df)).collect()}
    assert len(rows) == 2 and rows[1].duration == 50


def test_rule_by_rule_equals_fused_cleaning(spark, sf_small):
    """Applying each rule function in turn gives exactly the fused clean_trips rows."""
    from pyspark.sql import functions as F

    from tripstar.functions.timekeys import parse_padded_minute
    from tripstar.operators import clean as C
    from tripstar.sources.schemas import TRIP_FIELDS
    from tripstar.sources.tables import read_table

    raw = read_table(spark, sf_small, "ridership")
    df = C.blank_to_null(C.split_rejects(raw)[0], TRIP_FIELDS)
    df = C.drop_nonpositive(C.drop_malformed(C.drop_null_literals(C.drop_null_keys(df))))
    df = df.withColumn("start_time", parse_padded_minute(F.col("start_time")))
    df = C.impute_end_time(df)
    df = C.fill_model(C.fill_bike_id(C.fill_user_type(C.fill_station_names(df))))
    stepwise = df.select(
        F.col("trip_id").cast("long"), C.rounded_duration().alias("duration"),
        F.col("start_station_id").cast("int"), "start_time", "start_station_name",
        F.col("end_station_id").cast("int"), "end_time", "end_station_name", "bike_id", "user_type", "model",
        "source_file")
    fused = C.clean_trips(raw)
    assert sorted(map(tuple, stepwise.collect())) == sorted(map(tuple, fused.collect()))
