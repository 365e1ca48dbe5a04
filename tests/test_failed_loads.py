"""Loads that stop midway or break a constraint, on small made-up batches."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from tripstar.operators.checks import ConstraintViolation
from tripstar.plans import jobs as J
from tripstar.plans.warehouse import Warehouse
from tripstar.session import scratch_path
from tripstar.sources.schemas import RAW_STAGED_SCHEMA

T1, T2 = dt.datetime(2024, 10, 1), dt.datetime(2024, 11, 1)


def trip(tid, start, dur="600", s="7001", e="7002", user="Annual Member"):
    return (str(tid), dur, s, start, f"Station {s}", e, None, f"Station {e}", "11", user, None,
            "2021/Ridership-2021-06.csv")


FIRST = [trip(1, "06/01/2021 08:00"), trip(2, "07/02/2021 09:00"), trip(3, "06/03/2021 10:00")]
SECOND = [
    trip(1, "06/01/2021 08:00", dur="660"),                             # changed in place
    trip(2, "08/02/2021 09:00"),                                        # moves to another month
    trip(4, "08/04/2021 11:00", s="7003", user="Casual Member"),        # new trip, station and category
    trip(5, "08/04/2021 11:00", user="x" * 5000),                       # too wide, set aside
]


def stored(wh, names):
    return {n: sorted(map(repr, wh.read(n).drop("fact_id").collect())) for n in names}


def outcome(wh):
    tables = stored(wh, [*J.STAR_TABLES, "quarantine", "change_log", "metadata_table"])
    star = J.warehouse_star(wh)
    for name in list(J.M.STORED_SUMMARIES):
        found = wh.read_summary(name)
        tables[name] = sorted(map(repr, found.collect()))
        fresh = J.M.STORED_SUMMARIES[name](star).select(*found.columns)
        assert tables[name] == sorted(map(repr, fresh.collect())), name
    return tables


@pytest.fixture(scope="module")
def loaded(spark):
    """Makes copies of a warehouse that holds the first batch and its summaries."""
    root = scratch_path(spark, "wh-first")
    wh = Warehouse(spark, root)
    J.run_batch(wh, spark.createDataFrame(FIRST, RAW_STAGED_SCHEMA), at=T1, batch_id="first")
    J.refresh_complete(wh, list(J.M.STORED_SUMMARIES))

    def copy():
        to = scratch_path(spark, "wh-copy")
        shutil.copytree(root.removeprefix("file:"), to.removeprefix("file:"))
        return Warehouse(spark, to)

    return copy


@pytest.fixture(scope="module")
def clean_outcome(spark, loaded):
    wh = loaded()
    res = J.merge_batch(wh, spark.createDataFrame(SECOND, RAW_STAGED_SCHEMA), at=T2, batch_id="second")
    assert (res.inserted, res.updated, res.rejected) == (1, 2, 1)
    return outcome(wh)


class StopsInside(Warehouse):
    """Fails on purpose while it writes `table`, when half of the new rows are stored and the old ones are gone."""

    table = ""

    def _write_rows(self, target, rows, mode, partitions="static"):
        if target.split("/batch_id=")[0] != self.table:
            return super()._write_rows(target, rows, mode, partitions)
        super()._write_rows(target, rows.filter(F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == 0), mode, partitions)
        raise OSError("made-up failure")


def merge_second(wh):
    J.merge_batch(wh, wh.spark.createDataFrame(SECOND, RAW_STAGED_SCHEMA), at=T2, batch_id="second")


def test_reruns_after_a_stop_inside_each_write_equal_a_clean_run(spark, loaded, clean_outcome):
    """One merge that stops in one table after another; each new start first finishes what it finds."""
    wh = StopsInside(spark, loaded().root)
    tables = ["quarantine", "dim_time", "dim_user_type", "dim_station", "dim_bike", "change_log", "sequences",
              "fact_trip", "metadata_table", *(f"summaries/{n}" for n in J.M.STORED_SUMMARIES)]
    for wh.table in tables:
        with pytest.raises(OSError, match="made-up"):
            merge_second(wh)
    merge_second(Warehouse(spark, wh.root))
    assert outcome(wh) == clean_outcome


def test_reruns_after_stops_between_steps_equal_a_clean_run(spark, loaded, clean_outcome, monkeypatch):
    wh = loaded()

    def stops(*args, **kwargs):
        raise OSError("made-up failure")

    for step in ("touched", "note_pending", "commit", "empty_partitions", "clear_pending"):
        with monkeypatch.context() as m, pytest.raises(OSError, match="made-up"):
            m.setattr(wh, step, stops)
            merge_second(wh)
    merge_second(Warehouse(spark, wh.root))
    assert outcome(wh) == clean_outcome


def test_a_withdrawn_delivery_leaves_no_trace(spark, loaded):
    """Made-up deliveries: the second one is withdrawn, the third one stays."""
    third = spark.createDataFrame([trip(2, "09/02/2021 09:00", dur="700"), trip(6, "06/09/2021 07:00", s="7004")], RAW_STAGED_SCHEMA)
    wh, never = loaded(), loaded()
    before = outcome(wh)
    J.merge_batch(wh, spark.createDataFrame(SECOND, RAW_STAGED_SCHEMA), at=T2, batch_id="second", backup=True)
    assert J.withdraw_batch(wh, "second") == [] and outcome(wh) == before
    J.merge_batch(wh, spark.createDataFrame(SECOND, RAW_STAGED_SCHEMA), at=T2, batch_id="second", backup=True)
    J.merge_batch(wh, third, at=T2, batch_id="third", backup=True)
    assert J.withdraw_batch(wh, "second") == ["third"] and outcome(wh) == before
    for w in (wh, never):
        J.merge_batch(w, third, at=T2, batch_id="third")
    assert outcome(wh) == outcome(never)
    with pytest.raises(ValueError, match="no backup"):
        J.withdraw_batch(wh, "first")


def test_the_same_delivery_without_an_id_is_the_same_batch(spark, loaded):
    wh = loaded()
    second = spark.createDataFrame(SECOND, RAW_STAGED_SCHEMA)
    one = J.run_batch(wh, second, at=T2)
    before = stored(wh, ["quarantine", "change_log"])
    two = J.run_batch(wh, second.orderBy("trip_id"), at=T2)
    assert one.batch_id == two.batch_id and stored(wh, ["quarantine", "change_log"]) == before


SPOILED = {
    "not_null": lambda rows: rows.withColumn("duration", F.lit(None).cast("long")),
    "unique": lambda rows: rows.unionByName(rows),
    "range": lambda rows: rows.withColumn("duration", F.lit(10**17)),
    "reference": lambda rows: rows.withColumn("start_station_id", F.lit(9999)),
}


def test_a_violation_stops_the_load_with_every_table_unchanged(spark, loaded, monkeypatch):
    wh = loaded()
    names = [n for n in wh.schemas if n != "staging"]
    before = stored(wh, names)
    real = J.resolve_fact_keys
    for kind, spoil in SPOILED.items():
        monkeypatch.setattr(J, "resolve_fact_keys", lambda trips, ut, spoil=spoil: spoil(real(trips, ut)))
        with pytest.raises(ConstraintViolation, match=kind) as stopped:
            J.merge_batch(wh, spark.createDataFrame(SECOND, RAW_STAGED_SCHEMA), at=T2, batch_id="second")
        assert any(k.startswith(kind) and not df.isEmpty() for k, df in stopped.value.rows.items())
    assert stored(wh, names) == before
    wh.cleanup()
