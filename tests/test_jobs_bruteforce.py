"""Multi-batch jobs on the small delivered tables, checked against brute-force versions.

Each brute force recomputes the expected final trip set directly from the
cleaned rows with plain DataFrame logic and compares it with what the job
stored.
"""

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripstar.functions.timekeys import time_key
from tripstar.operators.clean import clean_strict, clean_trips
from tripstar.operators.dedupe import dedupe_trips
from tripstar.plans import catalog
from tripstar.sources.tables import read_table

VALUE_COLS = ["duration", "start_time_id", "end_time_id", "start_station_id", "end_station_id", "bike_id"]


def _latest_batch_version(trips_by_batch):
    """Per trip id, the de-duplicated version from the greatest batch that has it."""
    w = Window.partitionBy("trip_id").orderBy(F.col("_batch").desc())
    latest = trips_by_batch.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    return {r.trip_id: (r.duration, r.s, r.e, r.start_station_id, r.end_station_id, r.bike_id)
            for r in latest.select("*", time_key(F.col("start_time")).alias("s"),
                                   time_key(F.col("end_time")).alias("e")).collect()}


def _stored(df, key):
    return {r[key]: tuple(r[c] for c in VALUE_COLS) for r in df.collect()}


def test_backfill_takes_latest_year(spark, sf_small):
    raw = read_table(spark, sf_small, "ridership")
    parts = None
    for y in range(2019, 2025):
        t = dedupe_trips(clean_trips(raw.filter(F.col("source_file").startswith(f"{y}/")))).withColumn("_batch", F.lit(y))
        parts = t if parts is None else parts.unionByName(t)
    fact = catalog.backfill_years(spark, sf_small)
    assert fact.select("fact_id").distinct().count() == fact.count()
    assert _stored(fact, "source_id") == _latest_batch_version(parts)


def test_strict_load_takes_latest_year(spark, sf_small):
    raw = read_table(spark, sf_small, "ridership")
    parts = None
    for y in range(2019, 2024):
        t = dedupe_trips(clean_strict(raw.filter(F.col("source_file").startswith(f"{y}/")))).withColumn("_batch", F.lit(y))
        parts = t if parts is None else parts.unionByName(t)
    fact = catalog.load_trips_strict(spark, sf_small)
    assert _stored(fact, "trip_id") == _latest_batch_version(parts)


def test_incremental_summaries_equal_recompute_after_merge(spark, sf_small):
    from tripstar.operators.summaries import station_route, time_trip
    from tripstar.plans import jobs as J

    wh = catalog.merged_warehouse(spark, sf_small)
    star = J.warehouse_star(wh)
    for name, fn in (("time_trip", time_trip), ("station_route", station_route)):
        want = fn(star)
        got = wh.read_summary(name).select(*want.columns)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())), name


def test_merge_update_batch_matches_classification(spark, sf_small):
    fact = {r.source_id: r for r in catalog.merge_update_batch(spark, sf_small).collect()}
    first = {r.source_id: r for r in catalog.load_trips(spark, sf_small).collect()}
    changes = {r.trip_id: r.change for r in catalog.classify_batch_changes(spark, sf_small).collect()}
    inserted = {k for k, c in changes.items() if c == "insert"}
    assert set(fact) == set(first) | inserted
    for k, r in first.items():
        if changes.get(k) != "update":
            assert tuple(getattr(fact[k], c) for c in VALUE_COLS) == tuple(getattr(r, c) for c in VALUE_COLS)
    assert len({r.fact_id for r in fact.values()}) == len(fact)


def test_quarantine_report_counts_every_rejected_row(spark, sf_small):
    from tripstar.operators.clean import split_rejects

    got = {(r.batch_id, r.reason): r.rows for r in catalog.quarantine_report(spark, sf_small).collect()}
    want = {}
    for batch, table in (("initial", "ridership"), ("updates", "ridership_updates")):
        for r in split_rejects(read_table(spark, sf_small, table))[1].groupBy("reason").count().collect():
            want[(batch, r.reason)] = r["count"]
    assert got == want
