"""Streaming intake on made-up trip files: each file once, across a restart and a replay."""

import datetime as dt
import os

from tripstar.plans import jobs as J
from tripstar.plans.warehouse import Warehouse
from tripstar.session import scratch_path
from tripstar.sources.schemas import RAW_STAGED_SCHEMA
from tripstar.streaming.ingest import _merge_micro_batch, ingest_new_files

HEADER = "trip_id,trip_duration,start_station_id,start_time,start_station_name,end_station_id,end_time," \
         "end_station_name,bike_id,user_type,model\n"


def land(folder: str, name: str, lines: list[str], mtime: int) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(HEADER + "".join(line + "\n" for line in lines))
    os.utime(path, (mtime, mtime))


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_files_load_once_and_latest_file_wins(spark):
    # Made-up trips; trip 2 is corrected in the later file.
    landing = local(scratch_path(spark, "landing-test"))
    wh = Warehouse(spark, scratch_path(spark, "wh-stream"))
    checkpoint = scratch_path(spark, "ckpt-stream")
    at = dt.datetime(2024, 10, 1)
    land(landing, "2021/Ridership-2021-06.csv", [
        '1,600,7001,06/01/2021 08:00,"Alpha St, North",7002,06/01/2021 08:10,Beta Ave,11,Annual Member,',
        "2,300,7001,06/02/2021 09:00,Alpha St,7002,,Beta Ave,12,Casual Member,",
    ], 1_700_000_000)
    ingest_new_files(spark, landing, wh, checkpoint, at=at)
    J.refresh_complete(wh, list(J.M.STORED_SUMMARIES))
    land(landing, "2021/Ridership-2021-07.csv", [
        "2,360,7001,06/02/2021 09:00,Alpha St,7002,,Beta Ave,12,Casual Member,",
        "3,120,7003,07/04/2021 10:00,Gamma Rd,7003,07/04/2021 10:02,Gamma Rd,13,Annual Member,",
    ], 1_700_000_100)
    ingest_new_files(spark, landing, wh, checkpoint, at=at)

    fact = {r.source_id: r for r in wh.read("fact_trip").collect()}
    assert sorted(fact) == [1, 2, 3] and fact[2].duration == 360
    assert len({r.fact_id for r in fact.values()}) == 3
    stored = sorted(tuple(r) for r in wh.read_summary("time_trip").select("year", "month", "day", "hour",
                                                                           "trip_count").collect())
    assert stored == [(2021, 6, 1, 8, 1), (2021, 6, 2, 9, 1), (2021, 7, 4, 10, 1)]
    names = {r.station_id: r.station_name for r in wh.read("dim_station").collect()}
    assert names[7001] == "Alpha St" and names[7003] == "Gamma Rd"


def test_replayed_micro_batch_is_applied_once(spark):
    wh = Warehouse(spark, scratch_path(spark, "wh-replay"))
    rows = [("5", "600", "7001", "06/01/2021 08:00", "A", "7002", None, "B", "11", "Annual Member", None,
             "2021/Ridership-2021-06.csv")]
    batch = spark.createDataFrame(rows, RAW_STAGED_SCHEMA)
    merge = _merge_micro_batch(wh, lambda: "made-up-stream", dt.datetime(2024, 10, 1))
    merge(batch, 0)
    first = sorted(tuple(r) for r in wh.read("fact_trip").collect())
    merge(batch, 0)  # the same epoch again, as after a restart before the commit
    assert sorted(tuple(r) for r in wh.read("fact_trip").collect()) == first
    assert wh.read("change_log").count() == 1


def test_two_folders_with_checkpoints_of_their_own_and_a_dropped_fact(spark):
    # Made-up trips; both streams count their epochs from 0.
    wh = Warehouse(spark, scratch_path(spark, "wh-two-streams"))
    for trip in (1, 2):
        landing = local(scratch_path(spark, "landing-two"))
        land(landing, "2021/Ridership-2021-06.csv", [
            f"{trip},600,7001,06/01/2021 08:00,Alpha St,7002,06/01/2021 08:10,Beta Ave,11,Annual Member,"], 1_700_000_000)
        ingest_new_files(spark, landing, wh, scratch_path(spark, "ckpt-two"), at=dt.datetime(2024, 10, 1))
    assert sorted(r.source_id for r in wh.read("fact_trip").collect()) == [1, 2]
    wh.drop_tables(["fact_trip"])
    assert wh.read("fact_trip").count() == 0
