"""How stations are connected by trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripstar.plans.star import Star

# The share of its importance that a station passes on along its trips.
PASSED_ON = 0.85


def station_links(pairs: DataFrame) -> DataFrame:
    """Per start station and other end station, the share of the start's outgoing trips that end there."""
    links = pairs.filter("start_station_id != end_station_id").groupBy("start_station_id", "end_station_id").agg(
        F.sum("trips").alias("trips"))
    # A station has at most one row per other station.
    leaving = F.sum("trips").over(Window.partitionBy("start_station_id"))
    return links.select("start_station_id", "end_station_id", (F.col("trips") / leaving).alias("share"))


def importance(stations: DataFrame, links: DataFrame, precision: float = 1e-5) -> DataFrame:
    """`stations` (station_id, destinations and others) with the importance of each in the network.

    Every station passes its importance on to its destinations by their share of its trips; one without
    destinations passes it on to all stations alike. `PASSED_ON` of what arrives counts, the rest is spread
    evenly. Repeated until no value can be further than `precision` (relative) from the only solution:
    each step shrinks the distance at least by `PASSED_ON`, so the last change bounds what is left. Only
    rows per station are kept between steps, and three numbers reach the driver.
    """
    n = stations.count()
    if not n:
        return stations.withColumn("importance", F.lit(None).cast("double"))
    now = stations.withColumn("importance", F.lit(1.0 / n)).checkpoint()
    kept = F.sum(F.when(F.col("destinations") == 0, F.col("importance")))
    unlinked = now.agg(kept).first()[0] or 0.0
    while True:
        arriving = links.join(now.select(F.col("station_id").alias("start_station_id"), "importance"), "start_station_id").groupBy(
            F.col("end_station_id").alias("station_id")).agg(F.sum(F.col("share") * F.col("importance")).alias("arriving"))
        value = F.lit((1 - PASSED_ON) / n) + PASSED_ON * (F.coalesce("arriving", F.lit(0.0)) + unlinked / n)
        now = now.withColumnRenamed("importance", "before").join(arriving, "station_id", "left").select(
            *stations.columns, value.alias("importance"), F.abs(value - F.col("before")).alias("change")).checkpoint()
        change, least, unlinked = now.agg(F.sum("change"), F.min("importance"), F.coalesce(kept, F.lit(0.0))).first()
        now = now.drop("change")
        if change * PASSED_ON / (1 - PASSED_ON) <= precision * least:
            return now


def station_connectivity(star: Star) -> DataFrame:
    """Per station: how many other stations trips from it end at (`destinations`) and trips to it start at
    (`origins`), and its importance in the network. Expects trips grouped by station pair.

    Round trips link nothing; a station that has only those still has its row.
    """
    links = station_links(star.fact).checkpoint()
    ends = F.array(F.struct(F.col("start_station_id").alias("station_id"), F.lit(1).alias("out"), F.lit(0).alias("back")),
                   F.struct(F.col("end_station_id").alias("station_id"), F.lit(0).alias("out"), F.lit(1).alias("back")))
    linked = links.select(F.inline(ends)).groupBy("station_id").agg(F.sum("out").alias("destinations"), F.sum("back").alias("origins"))
    none = F.lit(0).cast("long")
    stations = star.dim_station.select("station_id", "station_name").join(linked, "station_id", "left").select(
        "station_id", "station_name", F.coalesce("destinations", none).alias("destinations"), F.coalesce("origins", none).alias("origins"))
    return importance(stations, links)
