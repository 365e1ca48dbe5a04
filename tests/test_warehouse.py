"""Warehouse jobs on small made-up batches: merges, moves, reloads and refreshes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripstar.operators.checks import constraint_report
from tripstar.operators.summaries import station_route, time_trip
from tripstar.plans import jobs as J
from tripstar.plans.warehouse import Warehouse
from tripstar.session import scratch_path
from tripstar.sources.schemas import RAW_STAGED_SCHEMA

T1, T2 = dt.datetime(2024, 10, 1), dt.datetime(2024, 11, 1)


def trip(tid, start, dur="600", s="7001", e="7002", sname="Alpha St", ename="Beta Ave", bike="11",
         user="Annual Member", model=None, src="2021/Ridership-2021-06.csv"):
    return (str(tid), dur, s, start, sname, e, None, ename, bike, user, model, src)


def batch(spark, rows):
    return spark.createDataFrame(rows, RAW_STAGED_SCHEMA)


FIRST = [
    trip(1, "06/01/2021 08:00"),
    trip(2, "06/02/2021 09:00", s="7002", e="7001", sname="Beta Ave", ename="Alpha St"),
    trip(3, "07/15/2021 10:00", s="7003", e="7003", sname="Gamma Rd", ename="Gamma Rd"),  # only July trip
    trip(4, "06/03/2021 11:00", bike="12", model="ICONIC"),
    trip(4, "06/03/2021 11:00", bike="12", model="ICONIC"),  # repeated line
]
SECOND = [
    trip(1, "06/01/2021 08:00"),                                   # unchanged
    trip(2, "06/02/2021 09:00", dur="660", s="7002", e="7001",      # update in place
         sname="Beta Ave (moved)", ename="Alpha St"),
    trip(3, "08/24/2021 10:00", s="7003", e="7003", sname="Gamma Rd", ename="Gamma Rd"),  # moves month
    trip(5, "08/25/2021 12:00", user=" Casual Member "),           # insert
]


@pytest.fixture(scope="module")
def merged(spark):
    wh = Warehouse(spark, scratch_path(spark, "wh-test"))
    r1 = J.run_batch(wh, batch(spark, FIRST), at=T1, batch_id="b1")
    fact1 = {r.source_id: r for r in wh.read("fact_trip").collect()}
    J.refresh_complete(wh, ["time_trip", "station_route"])
    r2 = J.run_batch(wh, batch(spark, SECOND), at=T2, batch_id="b2")
    return wh, r1, r2, fact1


def test_first_load(merged):
    wh, r1, _, fact1 = merged
    assert r1.inserted == 4 and sorted(fact1) == [1, 2, 3, 4]
    ids = [r.fact_id for r in fact1.values()]
    assert len(set(ids)) == 4 and min(ids) > 0


def test_merge_updates_inserts_and_moves(merged):
    wh, _, r2, fact1 = merged
    assert (r2.inserted, r2.updated, r2.unchanged) == (1, 2, 1)
    fact = {r.source_id: r for r in wh.read("fact_trip").collect()}
    assert sorted(fact) == [1, 2, 3, 4, 5]
    for k in (1, 2, 3, 4):
        assert fact[k].fact_id == fact1[k].fact_id
    assert fact[5].fact_id not in {r.fact_id for r in fact1.values()}
    assert fact[2].duration == 660
    assert (fact[3].start_year, fact[3].start_month) == (2021, 8)
    months = {(r.start_year, r.start_month) for r in wh.read("fact_trip").select("start_year", "start_month").collect()}
    assert (2021, 7) not in months


def test_dimensions_follow_both_batches(merged):
    wh = merged[0]
    names = {r.station_id: r.station_name for r in wh.read("dim_station").collect()}
    # 7002's latest trip is trip 4 (June 3rd, ending there as "Beta Ave"), not trip 2's new name.
    assert names[7002] == "Beta Ave"
    assert names[7003] == "Gamma Rd"
    types = {r.user_type_name: r.user_type_id for r in wh.read("dim_user_type").collect()}
    assert types == {"Annual Member": 1, "Casual Member": 2}
    models = {r.bike_id: r.model for r in wh.read("dim_bike").collect()}
    assert models[12] == "ICONIC" and models[11] == "UNKNOWN"


def test_incremental_refresh_equals_complete(merged, spark):
    wh = merged[0]
    inc = J.refresh_incremental(wh, "b2")
    star = J.warehouse_star(wh)
    for name, fn in (("time_trip", time_trip), ("station_route", station_route)):
        a = sorted(tuple(r) for r in inc[name].select(*fn(star).columns).collect())
        b = sorted(tuple(r) for r in fn(star).collect())
        assert a == b, name


def test_reload_and_empty_batch_change_nothing(merged, spark):
    wh = merged[0]
    before = sorted(tuple(r) for r in wh.read("fact_trip").collect())
    again = J.run_batch(wh, batch(spark, SECOND), at=dt.datetime(2024, 12, 1), batch_id="b3")
    assert (again.inserted, again.updated) == (0, 0) and again.changed_tables == []
    empty = J.run_batch(wh, batch(spark, []), at=dt.datetime(2024, 12, 2), batch_id="b4")
    assert empty.changed_tables == []
    assert sorted(tuple(r) for r in wh.read("fact_trip").collect()) == before
    fresh = {r.table_name: r.updated_at for r in wh.read("metadata_table").collect()}
    assert fresh["fact_trip"] == T2 and fresh["dim_user_type"] == T2


def test_constraints_clean(merged):
    wh = merged[0]
    bad = constraint_report(J.load_star_tables(wh)).filter(F.col("violations") > 0).collect()
    assert bad == []


def test_station_names_do_not_depend_on_batch_order(spark):
    a = [trip(10, "06/01/2021 08:00", sname="Old Name"), trip(11, "06/05/2021 08:00", sname="New Name")]
    names = []
    for order in ([a[0]], [a[1]]), ([a[1]], [a[0]]):
        wh = Warehouse(spark, scratch_path(spark, "wh-order"))
        for b in order:
            J.run_batch(wh, batch(spark, b), at=T1, check=False)
        names.append({r.station_id: r.station_name for r in wh.read("dim_station").collect()})
    assert names[0] == names[1] and names[0][7001] == "New Name"
