"""Property tests: exact rounding and wall-clock time parsing against plain Python."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripstar.functions.measures import rounded_mean
from tripstar.functions.timekeys import parse_any_minute, parse_loose_minute, parse_padded_minute, time_key

pairs = st.lists(st.tuples(st.integers(0, 10**12), st.integers(1, 10**6)), min_size=1, max_size=60)
minutes = st.lists(st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2035, 12, 31))
                   .map(lambda d: d.replace(second=0, microsecond=0)), min_size=1, max_size=60)


@settings(max_examples=5, deadline=None)
@given(pairs)
def test_rounded_mean_is_exact_half_up(spark, rows):
    df = spark.createDataFrame(rows, "total long, n long")
    got = df.select(rounded_mean(F.col("total"), F.col("n"), 2).alias("m2"),
                    rounded_mean(F.col("total"), F.col("n"), 0).alias("m0")).collect()
    for (total, n), r in zip(rows, got):
        exact = Decimal(total) / Decimal(n)
        assert Decimal(str(r.m2)) == exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.m0 == int(exact.quantize(Decimal("1"), rounding=ROUND_HALF_UP))


@settings(max_examples=5, deadline=None)
@given(minutes)
def test_time_texts_parse_back_to_their_minute(spark, stamps):
    texts = [(d.strftime("%m/%d/%Y %H:%M"), f"{d.month}/{d.day}/{d.year} {d.hour}:{d.minute:02d}",
              d.strftime("%Y-%m-%d %H:%M:%S")) for d in stamps]
    df = spark.createDataFrame(texts, "padded string, loose string, iso string")
    got = df.select(parse_padded_minute(F.col("padded")).alias("a"), parse_loose_minute(F.col("loose")).alias("b"),
                    parse_any_minute(F.col("iso")).alias("c"),
                    time_key(parse_padded_minute(F.col("padded"))).alias("k")).collect()
    for d, r in zip(stamps, got):
        assert r.a == d and r.b == d and r.c == d
        assert r.k == int(d.strftime("%Y%m%d%H%M"))


def test_detail_times_do_not_shift_in_a_daylight_saving_zone(spark):
    from tripstar.operators.reports import trip_details
    from tripstar.plans.star import build_star
    from tripstar.sources.schemas import RAW_STAGED_SCHEMA

    # A made-up trip starting inside the 2019-03-10 spring-forward gap of North American zones.
    row = ("1", "600", "7001", "03/10/2019 02:30", "A", "7002", None, "B", "1", "Annual Member", None, "f")
    prev = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
    try:
        star = build_star(spark.createDataFrame([row], RAW_STAGED_SCHEMA), shared=True)
        r = trip_details(star, 2019, 3).collect()[0]
        assert (r.start_time, r.end_time) == ("03/10/2019 02:30", "03/10/2019 02:40")
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)


def test_mean_stays_exact_for_millions_of_trips(spark):
    rows = [(n * 80033 // 100 + d, n) for n in (2_000_003, 10**9 + 7, 10**10) for d in (-1, 0, 1, n // 200, n // 200 + 1)]
    df = spark.createDataFrame(rows, "total long, n long")
    got = df.select("total", "n", rounded_mean(F.col("total"), F.col("n")).alias("mean")).collect()
    assert all(r["mean"] == ((r["total"] * 200 + r["n"]) // (2 * r["n"])) / 100 for r in got)
