"""Reports that count rows in several ways must not read or copy all rows once for each."""

import re
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tripstar.operators.checks import constraint_report, is_unique, references_exist
from tripstar.operators.clean import clean_trips
from tripstar.operators.dedupe import dedupe_trips, repeated_trip_ids
from tripstar.operators.dims import build_dim_time, load_dim_bike, load_dim_station
from tripstar.operators.reconcile import reconcile_load
from tripstar.plans import jobs
from tripstar.plans.warehouse import Warehouse
from tripstar.session import scratch_path
from tripstar.sources.schemas import RAW_COLUMNS

TYPED = "trip_id long, duration long, source_file string"


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_rows_of_repeated_ids_are_copied_to_count_distinct_ones(spark):
    trips = spark.createDataFrame([(1, 60, "a"), (1, 60, "b"), (1, 90, "b"), (2, 60, "a"), (None, 5, "a"), (None, 5, "a")], TYPED)
    found = repeated_trip_ids(trips)
    assert {tuple(r) for r in found.collect()} == {(1, 3, 2, 2), (None, 2, 1, 1)}
    copied = plan(found).split("Expand")
    assert len(copied) == 2 and "LeftSemi" in copied[1]


def test_one_pass_counts_a_files_lines_and_rejected_lines(spark):
    # Made-up lines; the second is wider than a trip id may be.
    line = ["60", "7", "01/01/2024 10:00", "A", "8", "01/01/2024 10:01", "B", "1", "Casual", None, "2024/a.csv"]
    raw = spark.createDataFrame([["1", *line], ["1" * 16, *line]], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    report = reconcile_load(raw, spark.createDataFrame([(1,)], "source_id long"))
    assert [tuple(r) for r in report.collect()] == [("2024/a.csv", 2, 1, 0, 0, 1)]
    assert plan(report).count("LogicalRDD") == 4  # lines, clean lines, versions and the fact


def made_up_lines(spark):
    """Made-up lines of three trips; the second trip comes in three versions, the third one twice the same."""
    rows = [(1, 60, "01"), (2, 60, "01"), (2, 90, "02"), (2, 70, "02"), (3, 60, "03"), (3, 60, "03")]
    lines = [[str(i), str(s), "7", f"{m}/05/2024 10:00", "A", "8", f"{m}/05/2024 10:01", "B", "1", "Casual", None, "2024/a.csv"]
             for i, s, m in rows]
    return spark.createDataFrame(lines, ", ".join(f"{c} string" for c in RAW_COLUMNS))


class Noting(Warehouse):
    """Keeps the names of all staged copies."""

    def stage(self, df, label):
        self.labels = [*getattr(self, "labels", []), label]
        return super().stage(df, label)


@pytest.mark.parametrize("sent", [jobs.SENT_IDS, 0])
def test_only_versions_of_repeated_trips_are_compared(spark, monkeypatch, sent):
    monkeypatch.setattr(jobs, "SENT_IDS", sent)
    wh, cleaned = Noting(spark, scratch_path(spark, "wh")), clean_trips(made_up_lines(spark))
    trips = jobs._one_per_trip(wh, cleaned)
    assert sorted(map(tuple, trips.collect())) == sorted(map(tuple, dedupe_trips(cleaned).select(*trips.columns).collect()))
    assert wh.labels == ["repeated", "compared" if sent else "trips"]
    if sent:
        compared = spark.read.parquet(wh._staged["compared"][0])
        assert {r.trip_id for r in compared.collect()} == {2, 3}


def test_a_first_load_copies_its_trips_once_for_the_fact_and_the_change_log(spark):
    wh = Noting(spark, scratch_path(spark, "wh"))
    res = jobs.run_batch(wh, made_up_lines(spark), at=datetime(2024, 10, 1), batch_id="first")
    assert res.inserted == 3 and "new_facts" in wh.labels and not {"classified", "change_set"} & {*wh.labels}
    log = wh.read("change_log").drop("batch_id", "user_type_id")
    assert {tuple(r) for r in log.collect()} == {
        (1, 1, 60, 202401051000, 202401051001, 7, 8, 1, "Casual"), (2, 1, 90, 202402051000, 202402051001, 7, 8, 1, "Casual"),
        (3, 1, 60, 202403051000, 202403051001, 7, 8, 1, "Casual")}


def test_keys_are_found_unique_by_bit_masks(spark):
    def unique(*ids):
        return is_unique(spark.createDataFrame([(i,) for i in ids], "id long"), "id")

    assert unique(*range(-70, 70), 10**10, 2**62) and unique()
    assert not unique(5, 69, 5) and not unique(-1, -1) and not unique(1, None)


def test_missing_references_are_counted_after_grouping(spark):
    fact = spark.createDataFrame([(1, 7, 7), (2, 7, 9), (3, 9, 9), (4, None, 7)], "source_id long, start_station_id int, end_station_id int")
    fact = fact.selectExpr("source_id AS fact_id", "*", *(f"0 AS {c}" for c in ("duration", "start_time_id", "end_time_id", "bike_id", "user_type_id")))
    report = constraint_report({"fact_trip": fact}, {"dim_station": spark.createDataFrame([(7,), (7,), (8,)], "station_id int")})
    assert {r.column_name: r.violations for r in report.filter("check = 'reference'").collect()} == {
        "start_station_id": 2, "end_station_id": 2}


def test_references_are_compared_by_bit_masks(spark):
    def exist(*minutes):
        fact = spark.createDataFrame([(m,) for m in minutes], "start_time_id long")
        known = spark.createDataFrame([(202401010959,), (202401011000,), (202401011001,)], "time_id long")
        return references_exist(fact, {"dim_time": known})

    assert exist() and exist(202401011000, 202401011000, 202401010959)
    assert not exist(202401011000, 202401011002) and not exist(202501010000) and not exist(202401011000, None)


def test_dimensions_choose_their_rows_without_sorting_all_trips(spark):
    # Made-up trips: later in the year, the same minute with ids that differ in high or low bits, both ends at one station.
    columns = "trip_id long, start_time timestamp_ntz, end_time timestamp_ntz, start_station_id int, start_station_name string, end_station_id int, end_station_name string, bike_id int, model string"
    rows = [(9, datetime(2023, 12, 31, 23, 59), 1, "old", 2, "UNKNOWN", 5, "A"), (3, datetime(2024, 1, 1), 1, "new", 2, "two", 5, "B"),
            (2**40, datetime(2024, 1, 1), 1, "newest", 3, "x", 5, "UNKNOWN"), (2**40 - 1, datetime(2024, 1, 1), 1, "z", 4, "NULL", -1, "C"),
            (7, datetime(2024, 2, 1), 6, "a", 6, "b", 5, "UNKNOWN")]
    trips = spark.createDataFrame([(i, t, t + timedelta(minutes=1), *rest) for i, t, *rest in rows], columns)
    stations, bikes, minutes = load_dim_station(trips), load_dim_bike(trips), build_dim_time(trips)
    assert {r.station_id: (r.station_name, r.name_seen, r.name_trip) for r in stations.collect()} == {
        1: ("newest", datetime(2024, 1, 1), 2**40), 2: ("two", datetime(2024, 1, 1), 3), 3: ("x", datetime(2024, 1, 1), 2**40),
        4: ("UNKNOWN", datetime(2024, 1, 1), 2**40 - 1), 6: ("b", datetime(2024, 2, 1), 7)}
    assert {r.bike_id: (r.model, r.model_trip) for r in bikes.collect()} == {5: ("B", 3), -1: ("UNKNOWN", 2**40 - 1)}
    assert {r.time_id for r in minutes.collect()} == {202312312359, 202401010000, 202401010001, 202402010000, 202402010001}
    for first_grouped in (stations, bikes):
        lowest = first_grouped._jdf.queryExecution().sparkPlan().toString().splitlines()
        assert next(line for line in reversed(lowest) if "Aggregate" in line).strip(" :+-").startswith("HashAggregate")


def test_ids_of_a_later_batch_follow_the_highest_one_given(spark):
    wh, lines = Warehouse(spark, scratch_path(spark, "wh")), made_up_lines(spark).repartition(3)
    jobs.run_batch(wh, lines.filter("trip_id != '3'"), at=datetime(2024, 10, 1), batch_id="first")
    first = {r.fact_id for r in wh.read("fact_trip").collect()}
    jobs.run_batch(wh, lines, at=datetime(2024, 10, 2), batch_id="second")
    later = {r.fact_id for r in wh.read("fact_trip").collect()} - first
    assert len(first) == 2 and len(later) == 1 and min(later) > max(first)


@pytest.mark.parametrize("sent", [jobs.SENT_IDS, 0])
def test_a_merge_shuffles_only_fact_rows_that_the_batch_may_change(spark, monkeypatch, sent):
    monkeypatch.setattr(jobs, "SENT_IDS", sent)
    wh = Warehouse(spark, scratch_path(spark, "wh"))
    wh.create_missing(datetime(2024, 10, 1))
    fact = spark.range(2000).selectExpr("id AS source_id", "202401010000 AS start_time_id", "2024 AS start_year", "1 AS start_month")
    fact.write.mode("overwrite").partitionBy("start_year", "start_month").parquet(wh.path("fact_trip"))
    ids = spark.createDataFrame([(5,), (1999,), (7000,)], "trip_id long")
    found = {r.source_id for r in jobs._stored_versions(wh, ids).collect()}
    assert {5, 1999} <= found and len(found) < 20
    kept = jobs._without(wh, wh.read("fact_trip"), ids.toDF("source_id"), "source_id")
    assert sorted(r.source_id for r in kept.collect()) == [i for i in range(2000) if i not in (5, 1999)]
