"""A star-schema trip warehouse stored as Parquet folders under one root.

Layout under `root`:

    dim_time/ dim_station/ dim_bike/ dim_user_type/     type-1 dimensions
    fact_trip/start_year=Y/start_month=M/               the trip fact
    staging/                                            text rows of the current batch
    quarantine/batch_id=B/                              rows rejected by width
    change_log/batch_id=B/                              signed old/new fact images
    pending_refresh/                                    batches that stored summaries lack
    writes_begun/ writes_finished/                      what a stopped job has yet to write
    backups/                                            rows that batches replaced, where they are kept
    summaries/<name>/                                   stored summaries
    metadata_table/                                     data dictionary: table times
    _work/                                              scratch of a running job

Parquet has no MERGE and no transactions. A job first stages everything that it
will store under `_work`, then notes all of it in `writes_begun` as one file, and
only then overwrites tables: whole dimensions, and the months of the fact that a
batch touches. If it stops before that note, no table has changed; if it stops
after it, even in the middle of a table, the next job finishes the writes from the
staged copies before it does anything else. One job at a time may write to a
warehouse. Folders of a stopped job stay under `_work`; once the next job has run
they are not needed.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripstar.sources.schemas import RAW_COLUMNS


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# How staged rows change a table: all rows anew, rows with new keys added, or the rows of some months anew.
REPLACE, ADD, MONTHS = "replace", "add", "months"

L, I, S, B, T = LongType(), IntegerType(), StringType(), BooleanType(), TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    "dim_time": _schema(("time_id", L), ("ts", T), ("year", I), ("quarter", I), ("month", I), ("day", I),
                        ("week", I), ("weekday", I), ("hour", I), ("minute", I)),
    "dim_station": _schema(("station_id", I), ("station_name", S), ("name_real", B), ("name_seen", T),
                           ("name_trip", L)),
    "dim_bike": _schema(("bike_id", I), ("model", S), ("model_known", B), ("model_seen", T), ("model_trip", L)),
    "dim_user_type": _schema(("user_type_id", I), ("user_type_name", S)),
    "fact_trip": _schema(("fact_id", L), ("source_id", L), ("duration", L), ("start_time_id", L),
                         ("end_time_id", L), ("start_station_id", I), ("end_station_id", I), ("bike_id", I),
                         ("user_type_id", I), ("start_year", I), ("start_month", I)),
    "metadata_table": _schema(("table_id", I), ("table_name", S), ("table_description", S),
                              ("created_at", T), ("updated_at", T)),
    "quarantine": _schema(*[(c, S) for c in RAW_COLUMNS], ("reason", S), ("batch_id", S)),
    "staging": _schema(*[(c, S) for c in RAW_COLUMNS]),
    "change_log": _schema(("batch_id", S), ("trip_id", L), ("sign", I), ("duration", L), ("start_time_id", L),
                          ("end_time_id", L), ("start_station_id", I), ("end_station_id", I), ("bike_id", I),
                          ("user_type_id", I), ("user_type", S)),
    "sequences": _schema(("name", S), ("last_value", L)),
    "pending_refresh": _schema(("batch_id", S)),
    "writes_begun": _schema(("write_id", L), ("position", I), ("target", S), ("source", S), ("row_schema", S), ("how", S),
                            ("months", ArrayType(I)), ("columns", ArrayType(S))),
    "writes_finished": _schema(("write_id", L)),
    "backups": _schema(("batch_id", S), ("write_id", L), ("position", I), ("target", S), ("source", S),
                       ("row_schema", S), ("months", ArrayType(I))),
    "backups_used": _schema(("write_id", L)),
}

# The older strict warehouse: natural keys, no week, no model, fact keyed by trip id.
V1_SCHEMAS: dict[str, StructType] = {
    "dim_time": _schema(("time_id", L), ("ts", T), ("year", I), ("quarter", I), ("month", I), ("day", I),
                        ("weekday", I), ("hour", I), ("minute", I)),
    "dim_station": SCHEMAS["dim_station"],
    "dim_bike": _schema(("bike_id", I)),
    "dim_user_type": SCHEMAS["dim_user_type"],
    "fact_trip": _schema(("trip_id", L), ("duration", L), ("start_time_id", L), ("end_time_id", L),
                         ("start_station_id", I), ("end_station_id", I), ("bike_id", I), ("user_type_id", I),
                         ("start_year", I), ("start_month", I)),
    "metadata_table": SCHEMAS["metadata_table"],
    "staging": _schema(("trip_id", L), ("duration", L), ("start_station_id", I), ("start_time", T),
                       ("start_station_name", S), ("end_station_id", I), ("end_time", T),
                       ("end_station_name", S), ("bike_id", I), ("user_type", S)),
    "quarantine": SCHEMAS["quarantine"],
    "change_log": SCHEMAS["change_log"],
    "writes_begun": SCHEMAS["writes_begun"],
    "writes_finished": SCHEMAS["writes_finished"],
}

STAR_TABLES = ["dim_time", "dim_station", "dim_bike", "dim_user_type", "fact_trip"]
PARTITIONED = {"fact_trip": ["start_year", "start_month"], "summaries/time_trip": ["year"]}

TABLE_DESCRIPTIONS = {
    "dim_time": "Calendar minutes at which trips start or end, keyed YYYYMMDDHHMI.",
    "dim_station": "Bike stations seen at either end of a trip, with their latest real name.",
    "dim_bike": "Bikes with the model of their latest trip of known model.",
    "dim_user_type": "Rider categories with a surrogate id per trimmed name.",
    "fact_trip": "One row per trip: duration and keys of its times, stations, bike and rider category.",
}


class Warehouse:
    """Paths, schemas and the write primitives of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str, layout: str = "v2"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout
        self.schemas = SCHEMAS if layout == "v2" else V1_SCHEMAS
        self._made: list[str] = []
        self._staged: dict[str, tuple[str, str]] = {}

    # ---------------------------------------------------------------- paths
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def summary_path(self, name: str) -> str:
        return f"{self.root}/summaries/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    # ----------------------------------------------------------------- I/O
    def read(self, name: str) -> DataFrame:
        schema = self.schemas[name]
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df.select(*schema.fieldNames())

    def read_summary(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.summary_path(name))

    def _empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], self.schemas[name])

    def write(self, name: str, df: DataFrame, mode: str = "overwrite") -> None:
        """Write a small table or one that can be made again; stored rows that matter go through `commit`."""
        df.write.mode(mode).parquet(self.path(name))

    # -------------------------------------------------------- stored changes
    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write `df` to a fresh scratch folder and read it back: lineage is cut and
        the rows are fixed, so later steps and retried tasks see the same data."""
        p = self.work_path(label)
        df.write.mode("overwrite").option("compression", "zstd").parquet(p)
        self._staged[label] = p, df.schema.json()
        return self.spark.read.schema(df.schema).parquet(p)

    def change(self, target: str, label: str, how: str = REPLACE, months: list[tuple[int, int]] = (),
               columns: list[str] | None = None) -> tuple:
        """The change that the rows staged as `label` make to the folder `target`, for `commit`.

        MONTHS replaces exactly the given months; those without staged rows end up empty. `columns` are SQL
        expressions that make the target's columns of the staged ones, so that one staged copy can serve two tables.
        """
        source, schema = self._staged[label]
        return target, source, schema, how, [y * 100 + m for y, m in months], columns

    def commit(self, changes: list[tuple], backup_for: str | None = None) -> None:
        """Store all changes, or none if the job stops before they are noted.

        With `backup_for` the rows that they replace are kept as the backup of that batch.
        """
        if not changes:
            return
        write_id = time.time_ns()
        if backup_for is not None:
            self._back_up(changes, write_id, backup_for)
        self._note("writes_begun", [(write_id, i, *c) for i, c in enumerate(changes)])
        for c in changes:
            self._store(*c)
        self._note("writes_finished", [(write_id,)])

    def recover(self) -> int:
        """Finish the writes of a job that stopped; returns how many tables were written."""
        open_ = self.read("writes_begun").join(self.read("writes_finished"), "write_id", "left_anti")
        rows = open_.orderBy("write_id", "position").collect()
        for r in rows:
            self._store(r["target"], r["source"], r["row_schema"], r["how"], r["months"], r["columns"])
        if rows:
            self._note("writes_finished", [(i,) for i in sorted({r["write_id"] for r in rows})])
        return len(rows)

    def _note(self, name: str, rows: list[tuple]) -> None:
        """Append rows as one file, so that either all of them are stored or none."""
        self.write(name, self.spark.createDataFrame(rows, self.schemas[name]).coalesce(1), mode="append")

    def _staged_rows(self, source: str, schema: str) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(source)

    def _store(self, target: str, source: str, schema: str, how: str, months: list[int], columns: list[str] | None) -> None:
        """Write staged rows to their table. Doing it again gives the same table, whatever was stored of it."""
        rows = self._staged_rows(source, schema)
        if columns:
            rows = rows.selectExpr(*columns)
        if target in self.schemas:
            rows = rows.select(*self.schemas[target].fieldNames())
        if how == MONTHS:
            self._overwrite_months(target, rows, months)
        elif how == ADD:
            key = rows.columns[0]
            self._write_rows(target, rows.join(self.read(target).select(key), key, "left_anti"), "append")
        else:
            self._write_rows(target, rows, "overwrite")

    def _write_rows(self, target: str, rows: DataFrame, mode: str, partitions: str = "static") -> None:
        by = PARTITIONED.get(target, [])
        if by and target not in self.schemas and rows.isEmpty():
            by = []  # partitions without rows have no file, and so no schema to read the table with
        rows.write.mode(mode).option("partitionOverwriteMode", partitions).partitionBy(*by).parquet(self.path(target))

    def batch_change(self, name: str, label: str, batch_id: str, columns: list[str] | None = None) -> list[tuple]:
        """The change that stores a batch's own rows of a table kept per batch, replacing those it stored before."""
        target = f"{name}/batch_id={batch_id}"
        source, schema = self._staged[label]
        if not self.exists(self.path(target)) and self._staged_rows(source, schema).isEmpty():
            return []
        return [self.change(target, label, columns=columns)]

    # --------------------------------------------------------------- backups
    def _back_up(self, changes: list[tuple], write_id: int, batch_id: str) -> None:
        """Keep what the changes will replace: the months that they touch, other tables whole."""
        kept = []
        for i, (target, _, schema, how, months, columns) in enumerate(changes):
            if target == "sequences":
                continue  # ids are never given twice, not even after a batch is withdrawn
            if target in self.schemas:
                old = self.read(target)
            elif self.exists(self.path(target)):
                old = self.spark.read.parquet(self.path(target))
            else:
                old = self.spark.createDataFrame([], StructType.fromJson(json.loads(schema)))
                old = old.selectExpr(*columns) if columns else old
            if how == MONTHS:
                year, month = PARTITIONED[target]
                old = old.filter((F.col(year) * 100 + F.col(month)).isin(months))
            source = f"{self.root}/backups/kept/{write_id}-{i}"
            old.write.parquet(source)
            kept.append((batch_id, write_id, i, target, source, old.schema.json(), months))
        self._note("backups", kept)

    def withdraw(self, batch_id: str) -> tuple[list[str], set[str]]:
        """Take every table back to before `batch_id` was merged.

        Returns the batches undone, the latest first, and the tables and summaries restored.

        Later batches are undone too and have to be merged again. All of them must have been merged with a backup.
        """
        self.recover()
        kept = self.read("backups").join(self.read("backups_used"), "write_id", "left_anti")
        first = kept.filter(F.col("batch_id") == batch_id).agg(F.min("write_id")).first()[0]
        if first is None:
            raise ValueError(f"no backup from before batch {batch_id}")
        rows = kept.filter(F.col("write_id") >= first).orderBy(F.desc("write_id"), "position").collect()
        # The newest first: where several batches changed a table, the oldest backup is written last.
        undo = [(r["target"], r["source"], r["row_schema"], MONTHS if r["months"] else REPLACE, r["months"], None) for r in rows]
        self.commit(undo)
        self._note("backups_used", [(i,) for i in sorted({r["write_id"] for r in rows})])
        return list(dict.fromkeys(r["batch_id"] for r in rows)), {r["target"] for r in rows}

    def note_pending(self, batch_id: str) -> None:
        """Note, before the fact changes, that stored summaries will lack this batch."""
        self.write("pending_refresh", self.spark.createDataFrame([(batch_id,)], self.schemas["pending_refresh"]),
                   mode="append")

    def pending(self, batch_id: str) -> tuple[int, int]:
        """How many notes of missing batches there are, and how many of them name this batch."""
        r = self.read("pending_refresh").agg(F.count("*"), F.count_if(F.col("batch_id") == batch_id)).first()
        return int(r[0]), int(r[1])

    def clear_pending(self) -> None:
        self.write("pending_refresh", self._empty("pending_refresh"))

    def work_path(self, label: str) -> str:
        p = f"{self.root}/_work/{label}-{uuid.uuid4().hex[:12]}"
        self._made.append(p)
        return p

    def write_summaries(self, summaries: dict[str, DataFrame], backup_for: str | None = None) -> dict[str, DataFrame]:
        """Store summaries together, replacing any stored versions whole."""
        for name, df in summaries.items():
            self.stage(df, f"summary-{name}")
        self.commit([self.change(f"summaries/{name}", f"summary-{name}") for name in summaries], backup_for)
        return {name: self.read_summary(name) for name in summaries}

    def cleanup(self) -> None:
        """Remove the scratch folders this object created during this run."""
        for p in self._made:
            fs, jp = self._fs(p)
            if fs.exists(jp):
                fs.delete(jp, True)
        self._made.clear()

    # ---------------------------------------------------------- lifecycle
    def create_missing(self, at: dt.datetime) -> list[str]:
        """Create every missing table empty, record created star tables in the dictionary, and finish
        what a stopped job left unwritten."""
        created = []
        for name in self.schemas:
            path = self.path(name)
            if not self.exists(path):
                # An empty folder read with the table's schema is an empty table.
                fs, p = self._fs(path)
                fs.mkdirs(p)
                created.append(name)
        self._describe([n for n in STAR_TABLES if n in created], at)
        self.recover()
        return created

    def _describe(self, tables: list[str], at: dt.datetime) -> None:
        """Enter tables created at `at` in the data dictionary."""
        if tables:
            top = self.read("metadata_table").agg(F.max("table_id")).first()[0] or 0
            rows = [(top + i + 1, n, TABLE_DESCRIPTIONS[n], at, None) for i, n in enumerate(tables)]
            add = self.spark.createDataFrame(rows, self.schemas["metadata_table"])
            self.write("metadata_table", add, mode="append")

    def recreate(self, summaries: list[str], at: dt.datetime) -> None:
        """Drop every table and the given stored summaries with all their rows and create them empty."""
        self.create_missing(at)
        self.drop_tables(list(self.schemas))
        for name in summaries:
            if self.exists(self.summary_path(name)):
                self._write_rows(f"summaries/{name}", self.read_summary(name).limit(0), "overwrite")
        self._describe(STAR_TABLES, at)

    def last_id(self, name: str, fallback) -> int:
        """The last id given out by the counter `name`; `fallback()` if it was never stored.

        With a stored counter no batch has to scan the whole fact for its highest id.
        """
        last = self.read("sequences").filter(F.col("name") == name).agg(F.max("last_value")).first()[0]
        return int(last) if last is not None else int(fallback() or 0)

    def last_id_change(self, name: str, last: int) -> tuple:
        """The change that stores the counter."""
        row = self.spark.createDataFrame([(name, last)], self.schemas["sequences"])
        self.stage(self.read("sequences").filter(F.col("name") != name).unionByName(row), "sequences")
        return self.change("sequences", "sequences")

    def drop_tables(self, names: list[str]) -> None:
        """Drop tables by replacing them with empty ones (their files are Spark's to remove)."""
        for n in names:
            if n in PARTITIONED:
                # Overwriting with no rows would leave every partition in place.
                months = self.read(n).select(*PARTITIONED[n]).distinct().collect()
                self.empty_partitions(n, [tuple(m) for m in months])
            elif n in self.schemas:
                self.write(n, self._empty(n))

    def touched(self, tables: list[str], at: dt.datetime) -> tuple:
        """The change that sets updated_at of the given star tables to the batch time `at`."""
        ts = F.lit(at).cast("timestamp_ntz")
        self.stage(self.read("metadata_table").withColumn(
            "updated_at", F.when(F.col("table_name").isin(*tables), ts).otherwise(F.col("updated_at"))), "metadata")
        return self.change("metadata_table", "metadata")

    def empty_partitions(self, name: str, months: list[tuple[int, int]]) -> None:
        """Remove all rows of the given (year, month) partitions, through Spark's own
        static partition overwrite of an external table over the folder."""
        if not months:
            return
        schema = self.schemas[name]
        table = f"tripstar_{name}_{uuid.uuid4().hex[:10]}"
        data_cols = [f for f in schema.fields if f.name not in PARTITIONED[name]]
        cols_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = ", ".join(PARTITIONED[name])
        self.spark.sql(f"CREATE TABLE {table} ({cols_ddl}) USING parquet PARTITIONED BY ({parts}) "
                       f"LOCATION '{self.path(name)}'")
        try:
            nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
            for y, m in months:
                self.spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (start_year={int(y)}, "
                               f"start_month={int(m)}) SELECT {nulls} WHERE false")
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _overwrite_months(self, name: str, rows: DataFrame, months: list[int]) -> None:
        """Replace exactly the partitions `months` (YYYYMM) of a partitioned table with `rows`.

        Rows are range partitioned on (year, month, time key) so a large month
        is written by several tasks and every file covers a narrow, sorted
        time range. Months without rows end up empty.
        """
        parts = PARTITIONED[name]
        # The unique trip id ends the range key, so even a single minute that
        # holds a large share of the trips can be split across write tasks.
        # No fixed partition count: adaptive execution sizes the tasks.
        sort_keys = ["start_time_id", "source_id" if "source_id" in rows.columns else "trip_id"]
        laid_out = rows.repartitionByRange(*parts, *sort_keys).sortWithinPartitions(*parts, *sort_keys)
        self._write_rows(name, laid_out, "overwrite", partitions="dynamic")
        present = {r[0] * 100 + r[1] for r in rows.select(*parts).distinct().collect()}
        self.empty_partitions(name, [divmod(m, 100) for m in months if m not in present])
