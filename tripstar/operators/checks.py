"""Warehouse constraints as checks that return violating rows.

Parquet tables accept neither CHECK constraints nor keys, so each constraint
is a DataFrame that selects its offending rows. `constraint_report` counts
them per check, table and column in one aggregate per table; loads call it on
the rows they are about to write and refuse to write on any violation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Calendar ranges of the time dimension.
TIME_RANGES = {
    "quarter": (1, 4), "month": (1, 12), "day": (1, 31), "week": (1, 53),
    "weekday": (1, 7), "hour": (0, 23), "minute": (0, 59),
}
# Digit limits of ids and measures (NUMBER(n) columns of the source design).
DIGIT_LIMITS = {
    "fact_trip": {"source_id": 10, "duration": 8, "start_time_id": 12, "end_time_id": 12,
                  "start_station_id": 6, "end_station_id": 6, "bike_id": 6, "user_type_id": 6},
    "dim_station": {"station_id": 6},
    "dim_bike": {"bike_id": 6},
    "dim_user_type": {"user_type_id": 6},
    "dim_time": {"time_id": 12},
}
UNIQUE_KEYS = {
    "dim_time": [["time_id"]],
    "dim_station": [["station_id"]],
    "dim_bike": [["bike_id"]],
    "dim_user_type": [["user_type_id"], ["user_type_name"]],
    "fact_trip": [["fact_id"], ["source_id"]],
}
# Fact column -> (dimension, key column)
FOREIGN_KEYS = {
    "start_time_id": ("dim_time", "time_id"),
    "end_time_id": ("dim_time", "time_id"),
    "start_station_id": ("dim_station", "station_id"),
    "end_station_id": ("dim_station", "station_id"),
    "bike_id": ("dim_bike", "bike_id"),
    "user_type_id": ("dim_user_type", "user_type_id"),
}


def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.filter(cond)


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with their row count."""
    return df.groupBy(*keys).count().filter(F.col("count") > 1)


def key_bit(key: Column) -> Column:
    """The bit of an integer key in the mask of its group of 64 neighbouring numbers."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), key.bitwiseAND(63).cast("int"))


def is_unique(df: DataFrame, key: str) -> bool:
    """Whether no value of the integer column `key` is NULL or held by two rows.

    Each group of 64 neighbouring numbers is one bit mask, so that close ids need little memory and shuffling.
    """
    masks = df.groupBy(F.shiftright(F.col(key).cast("long"), 6)).agg(F.bit_or(key_bit(F.col(key))).alias("seen"), F.count("*").alias("rows"))
    return masks.filter(F.coalesce(F.bit_count("seen"), F.lit(0)) < F.col("rows")).isEmpty()


def references_exist(fact: DataFrame, dims: dict[str, DataFrame]) -> bool:
    """Whether every key in the fact, none of them NULL, has a row in its dimension.

    Keys are compared as bit masks of 64 neighbouring numbers. So a task keeps a group for each hour or so of the
    trips' times, not one for each minute.
    """
    columns = [c for c, (dim, _) in FOREIGN_KEYS.items() if dim in dims and c in fact.columns]
    held_in = sorted({FOREIGN_KEYS[c] for c in columns})

    def masks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("dim", F.shiftright("key", 6).alias("group")).agg(F.bit_or(key_bit(F.col("key"))).alias(name), F.count_if(F.col("key").isNull()).alias(f"{name}_nulls"))

    used = fact.select(F.inline(F.array(*[
        F.struct(F.lit(held_in.index(FOREIGN_KEYS[c])).alias("dim"), F.col(c).cast("long").alias("key")) for c in columns])))
    known = reduce(DataFrame.union, [
        dims[d].select(F.lit(i).alias("dim"), F.col(pk).cast("long").alias("key")) for i, (d, pk) in enumerate(held_in)])
    both = masks(used, "used").join(masks(known, "known"), ["dim", "group"], "left")
    missing = F.col("used").bitwiseAND(F.bitwise_not(F.coalesce("known", F.lit(0).cast("long")))) != 0
    return both.filter((F.col("used_nulls") > 0) | missing).isEmpty()


def range_violation(col: str, lo: int | None = None, hi: int | None = None) -> Column:
    c = F.col(col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (c < lo)
    if hi is not None:
        bad = bad | (c > hi)
    return F.coalesce(bad, F.lit(False))


def check_ranges(df: DataFrame, bounds: dict[str, tuple[int | None, int | None]]) -> DataFrame:
    cond = F.lit(False)
    for c, (lo, hi) in bounds.items():
        cond = cond | range_violation(c, lo, hi)
    return df.filter(cond)


def digit_bounds(limits: dict[str, int]) -> dict[str, tuple[int | None, int]]:
    """NUMBER(n) as a range: |value| < 10^n (bike -1 is the unknown member)."""
    return {c: (-(10 ** n) + 1, 10 ** n - 1) for c, n in limits.items()}


def check_foreign_keys(fact: DataFrame, dims: dict[str, DataFrame],
                       keys: dict[str, tuple[str, str]] = FOREIGN_KEYS) -> dict[str, DataFrame]:
    """Per fact column, the fact rows whose key has no dimension row (left anti joins)."""
    out = {}
    for col, (dim, pk) in keys.items():
        d = dims[dim].select(F.col(pk).alias(col)).distinct()
        out[col] = fact.join(d, col, "left_anti")
    return out


def constraint_report(tables: dict[str, DataFrame],
                      reference_dims: dict[str, DataFrame] | None = None,
                      unique_keys: dict[str, list[list[str]]] = UNIQUE_KEYS, references: bool = True) -> DataFrame:
    """One row per check applied: check, table_name, column_name, violations (0 when clean).

    Fact references are checked against `reference_dims` if given, else
    against the dimensions among `tables`, and not at all without `references`.
    """
    spark = next(iter(tables.values())).sparkSession
    parts: list[DataFrame] = []

    def counts(table: str, df: DataFrame, checks: list[tuple[str, str, Column]]) -> None:
        if not checks:
            return
        agg = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
        parts.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(chk).alias("check"), F.lit(table).alias("table_name"),
                     F.lit(col).alias("column_name"), F.col(f"c{i}").cast("long").alias("violations"))
            for i, (chk, col, _) in enumerate(checks)
        ])).alias("r")).select("r.*"))

    for table, df in tables.items():
        checks = [("not_null", c, F.col(c).isNull()) for c in df.columns]
        if table == "dim_time":
            checks += [("range", c, range_violation(c, lo, hi)) for c, (lo, hi) in TIME_RANGES.items()]
        for c, (lo, hi) in digit_bounds(DIGIT_LIMITS.get(table, {})).items():
            checks.append(("range", c, range_violation(c, lo, hi)))
        counts(table, df, checks)
        for keys in unique_keys.get(table, []):
            dup = df.groupBy(*keys).count().filter(F.col("count") > 1)
            parts.append(dup.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("violations")).select(
                F.lit("unique").alias("check"), F.lit(table).alias("table_name"),
                F.lit(",".join(keys)).alias("column_name"), "violations"))
    if references and "fact_trip" in tables:
        # The fact is reduced to its distinct keys, with their number of rows, before dimensions are compared.
        dims = reference_dims or tables
        f = tables["fact_trip"]
        cols = [c for c, (d, _) in FOREIGN_KEYS.items() if d in dims and c in f.columns]
        if cols:
            # Columns go by number there: rows of numbers alone are grouped several times faster than texts.
            used = F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).cast("long").alias("key")) for i, c in enumerate(cols)])
            used = f.select(F.inline(used)).groupBy("column", "key").count()
            held_in = sorted({FOREIGN_KEYS[c] for c in cols})
            used = used.withColumn("dim", F.element_at(F.array(*[F.lit(held_in.index(FOREIGN_KEYS[c])) for c in cols]), F.col("column") + 1))
            known = reduce(DataFrame.union, [
                dims[d].select(F.lit(i).alias("dim"), F.col(pk).cast("long").alias("key")) for i, (d, pk) in enumerate(held_in)])
            # An anti join would be moved before the grouping and compare every row.
            missing = used.join(known.withColumn("known", F.lit(True)), ["dim", "key"], "left").filter(F.col("known").isNull()).agg(*[
                F.coalesce(F.sum(F.when(F.col("column") == i, F.col("count"))), F.lit(0)).alias(c) for i, c in enumerate(cols)])
            rows = F.array(*[
                F.struct(F.lit("reference").alias("check"), F.lit("fact_trip").alias("table_name"),
                         F.lit(c).alias("column_name"), F.col(c).cast("long").alias("violations"))
                for c in cols])
            parts.append(missing.select(F.explode(rows).alias("r")).select("r.*"))
    if not parts:
        return spark.createDataFrame([], "check string, table_name string, column_name string, violations long")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def offending_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Violating rows per (check, table, column) for inspection."""
    out: dict[str, DataFrame] = {}
    for table, df in tables.items():
        out[f"not_null:{table}"] = check_not_null(df, df.columns)
        for keys in UNIQUE_KEYS.get(table, []):
            out[f"unique:{table}:{','.join(keys)}"] = check_unique(df, keys)
        bounds = dict(TIME_RANGES) if table == "dim_time" else {}
        bounds.update(digit_bounds(DIGIT_LIMITS.get(table, {})))
        if bounds:
            out[f"range:{table}"] = check_ranges(df, bounds)
    if "fact_trip" in tables:
        for col, bad in check_foreign_keys(tables["fact_trip"], tables).items():
            out[f"reference:fact_trip:{col}"] = bad
    return out


class ConstraintViolation(RuntimeError):
    """Raised when a load would write rows that break a warehouse constraint.

    `rows` holds the offending rows per broken check, for inspection.
    """

    def __init__(self, message: str, rows: dict[str, DataFrame] | None = None):
        super().__init__(message)
        self.rows = rows or {}
