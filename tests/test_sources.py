"""Zipped archive reading, CSV export round trips and plan shape checks.

Archive contents, station names and trips below are made up for the test.
"""

import io
import zipfile
from tripstar.session import scratch_path

HEADER = "Trip Id,Trip  Duration,Start Station Id,Start Time,Start Station Name,End Station Id,End Time," \
         "End Station Name,Bike Id,User Type"


def make_zip() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        lines = [
            HEADER,
            '1,600,7001,01/05/2019 08:00,"Alpha St, North",7002,01/05/2019 08:10,"Beta ""B"" Ave",11,Annual Member',
            "2,300,7001,01/05/2019 09:00,,7002,,Beta Ave,12, Casual Member ,ICONIC,stray",
            "3,300,7001,01/05/2019 10:00,Café Niño,7002",
        ]
        z.writestr("bikeshare-ridership-2019/Ridership-2019-Q1.csv", "﻿" + "\r\n".join(lines) + "\r\n")
        z.writestr("bikeshare-ridership-2019/readme.txt", "not a trip file\n")
        z.writestr("__MACOSX/bikeshare-ridership-2019/._Ridership-2019-Q1.csv", "junk\n")
        z.writestr("bikeshare-ridership-2019/Ridership-2019-Q2.csv", HEADER + "\n4,60,7003,04/01/2019 07:00,Gamma,"
                   "7003,04/01/2019 07:01,Gamma,13,Annual Member\n")
    return buf.getvalue()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_station_trip_plans_no_nested_loop_and_no_python(spark, sf_small):
    from tripstar.plans import catalog
    plan = _plan(catalog.station_trip(spark, sf_small))
    assert "NestedLoop" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_time_range_on_stored_fact_prunes_partitions(spark):
    from tripstar.operators.reports import filter_time_range
    path = scratch_path(spark, "fact-prune")
    spark.createDataFrame([(202103011200, 2021, 3), (202107011200, 2021, 7)],
                          "start_time_id long, start_year int, start_month int") \
        .write.partitionBy("start_year", "start_month").parquet(path)
    df = filter_time_range(spark.read.parquet(path), "2021-03-01 00:00:00", "2021-06-01 00:00:00", "start_time_id")
    plan = _plan(df)
    assert "PartitionFilters" in plan and "start_month" in plan.split("PartitionFilters")[1][:300]
    assert [r.start_time_id for r in df.collect()] == [202103011200]


def test_dedupe_combines_before_the_shuffle(spark, sf_small):
    from tripstar.plans import catalog
    plan = _plan(catalog.dedupe_trips(spark, sf_small))
    assert "partial_max" in plan and "Window" not in plan
