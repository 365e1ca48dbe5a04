"""Whole warehouse jobs compared with results worked out another way from the same tables."""

from compare import rows_of_spark
from tripstar.operators import summaries as M
from tripstar.operators.clean import clean_trips
from tripstar.operators.dedupe import dedupe_trips
from tripstar.plans import catalog, jobs
from tripstar.sources.tables import read_table


def test_stored_summaries_equal_the_merged_fact(spark, sf_small):
    wh = catalog.loaded_warehouse(spark, sf_small)
    jobs.refresh_complete(wh)
    jobs.merge_batch(wh, read_table(spark, sf_small, "ridership_updates"), batch_id="updates")
    star = jobs.warehouse_star(wh)
    for name, summary in M.STORED_SUMMARIES.items():
        want = summary(star)
        stored = wh.read_summary(name).select(*want.columns)
        assert sorted(rows_of_spark(stored), key=str) == sorted(rows_of_spark(want), key=str), name


def test_rebuilt_warehouse_holds_only_the_new_delivery(spark, sf_small):
    wh = catalog.loaded_warehouse(spark, sf_small)
    jobs.refresh_complete(wh)
    wh.recreate(list(M.STORED_SUMMARIES), catalog.UPDATE_BATCH_AT)
    for table in ("fact_trip", "dim_time", "dim_station", "dim_bike", "dim_user_type", "quarantine", "staging", "change_log"):
        assert wh.read(table).isEmpty(), table
    assert all(wh.read_summary(name).isEmpty() for name in M.STORED_SUMMARIES)

    delivery = read_table(spark, sf_small, "ridership_updates")
    jobs.run_batch(wh, delivery, at=catalog.UPDATE_BATCH_AT)
    fresh = catalog.new_warehouse(spark)
    jobs.run_batch(fresh, delivery, at=catalog.UPDATE_BATCH_AT)
    for table in ("fact_trip", "dim_time", "dim_station", "dim_bike", "dim_user_type", "metadata_table"):
        got, want = (sorted(rows_of_spark(w.read(table).drop("fact_id")), key=str) for w in (wh, fresh))
        assert got == want, table


def test_emptied_months_leave_no_storage(spark, sf_small):
    report = {r.partition for r in catalog.storage_report_after_merge(spark, sf_small).collect()}
    assert "start_year=2020/start_month=2" in report
    assert not {"start_year=2020/start_month=1", "start_year=2022/start_month=2"} & report
