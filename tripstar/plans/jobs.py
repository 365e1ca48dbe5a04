"""Warehouse jobs: batch loads, merges, backfills, refreshes and exports.

`run_batch` is the whole load of one delivery into a warehouse:

1. create missing tables; quarantine rows wider than the declared widths;
2. stage the batch as text, clean it and keep one row per trip id;
3. find unseen minutes for dim_time and unseen names for dim_user_type (ids
   never change), recompute the station and bike dimensions by their stored
   ranks;
4. classify the batch against the fact (insert, update, unchanged) and give new
   trips fresh fact ids;
5. check keys, ranges and references of what is about to be written; a
   violation stops the load before any table but the staging one changes;
6. note that stored summaries fall behind, then commit all changes together: the
   data dictionary with the batch time for every changed table, the signed change
   set, the rejects, the dimensions, and only those months of the fact that the
   batch touches, old and new.

Reloading the same batch, or an empty one, finds nothing to change. A load that
stopped is simply run again: what it had decided to write is finished first (see
`tripstar.plans.warehouse`), and summaries that may lack a part are recomputed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.operators import summaries as M
from tripstar.operators.checks import UNIQUE_KEYS, ConstraintViolation, constraint_report, is_unique, offending_rows, references_exist
from tripstar.operators.clean import clean_strict, clean_trips, split_rejects
from tripstar.operators.dedupe import TRIP_COLUMNS, dedupe_trips
from tripstar.operators.dims import build_dim_time, load_dim_bike, load_dim_station, load_dim_user_type
from tripstar.operators.keys import assign_surrogate_keys
from tripstar.operators.merge import INSERT, UPDATE, key_marks, marked
from tripstar.operators.refresh import (
    REFRESH,
    FACT_COMPARE,
    classify_changes,
    fact_change_set,
    fact_period,
)
from tripstar.plans.star import Star, resolve_fact_keys
from tripstar.plans.warehouse import ADD, MONTHS, STAR_TABLES, Warehouse
from tripstar.sources.archives import ARCHIVE_YEAR, read_zipped_csv
from tripstar.sources.trip_files import read_years, write_year_folders

# Up to so many trip ids (about 200 MB) are sent to every task; more are found by a shuffle.
SENT_IDS = 5_000_000
# The change-log row of a new trip, from its fact row with the name of its rider category.
INSERTED_IMAGE = ["source_id AS trip_id", "1 AS sign", *FACT_COMPARE, "user_type"]


@dataclass
class BatchResult:
    batch_id: str
    inserted: int = 0
    updated: int = 0
    unchanged: int = 0
    rejected: int = 0
    changed_tables: list[str] = field(default_factory=list)
    touched_months: list[tuple[int, int]] = field(default_factory=list)


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def warehouse_star(wh: Warehouse) -> Star:
    """The stored star of a warehouse, for reports and summaries."""
    return Star(
        fact=lambda: wh.read("fact_trip"),
        dim_time=lambda: wh.read("dim_time"),
        dim_station=lambda: wh.read("dim_station"),
        dim_bike=lambda: wh.read("dim_bike"),
        dim_user_type=lambda: wh.read("dim_user_type"),
    )


def _changed_rows(old: DataFrame, new: DataFrame, key: str, cols: list[str],
                  visible: list[str] | None = None) -> tuple[int, int]:
    """Rows of `new` absent from `old` or differing in any of `cols`, and in `visible` columns."""
    visible = visible if visible is not None else cols
    o = old.select(key, *[F.col(c).alias(f"_o_{c}") for c in cols], F.lit(True).alias("_in"))
    j = new.join(o, key, "left")

    def cond(cs):
        c = F.col("_in").isNull()
        for x in cs:
            c = c | ~F.col(x).eqNullSafe(F.col(f"_o_{x}"))
        return c

    r = j.agg(F.count_if(cond(cols)).alias("any"), F.count_if(cond(visible)).alias("vis")).first()
    return int(r["any"]), int(r["vis"])


def _stored_versions(wh: Warehouse, trips: DataFrame, key: str = "source_id") -> DataFrame:
    """The fact rows of the batch's trip ids, and few others.

    A key-only scan (source id plus the partition columns, which cost
    nothing to read) finds the months that hold any of the ids; only they are
    then read in full. Of these, rows without a mark of the batch's ids are left
    out where they are read, so a small batch does not shuffle the whole fact.
    """
    fact, keys = wh.read("fact_trip"), trips.select(F.col("trip_id").alias(key))
    marks = wh.stage(key_marks(keys, key), "marks")
    months = (marked(fact.select(key, "start_year", "start_month"), key, marks).join(keys, key, "left_semi")
              .select("start_year", "start_month").distinct().collect())
    if not months:
        return fact.limit(0)
    ym = F.col("start_year") * 100 + F.col("start_month")
    return marked(fact.filter(ym.isin(*[y * 100 + m for y, m in months])), key, marks)


def _without(wh: Warehouse, rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose key is not among `ids`; only those that may be are ever shuffled."""
    if ids.count() <= SENT_IDS:
        return rows.join(F.broadcast(ids), key, "left_anti")
    marks = wh.stage(key_marks(ids, key), "marks")
    return marked(rows, key, marks, "left_anti").unionByName(marked(rows, key, marks).join(ids, key, "left_anti"))


def _gate(tables: dict[str, DataFrame], reference_dims: dict[str, DataFrame]) -> None:
    """Raise if any row of `tables` breaks a constraint; the error carries the rows."""
    # Rows with the same key, or with one that no dimension has, are counted only if there are any: that shuffles every key.
    doubtful = {t: [keys for keys in UNIQUE_KEYS[t] if t != "fact_trip" or not is_unique(df, *keys)] for t, df in tables.items()}
    missing = not references_exist(tables["fact_trip"], reference_dims)
    report = constraint_report(tables, reference_dims, doubtful, references=missing).filter(F.col("violations") > 0).collect()
    if report:
        broken = {f"{r.check}:{r.table_name}" for r in report}
        rows = offending_rows({**reference_dims, **tables})
        raise ConstraintViolation(
            "; ".join(f"{r.check} {r.table_name}.{r.column_name}: {r.violations}" for r in report),
            {k: df for k, df in rows.items() if ":".join(k.split(":")[:2]) in broken})


def _one_per_trip(wh: Warehouse, cleaned: DataFrame, priority: list[str] | None = None) -> DataFrame:
    """One row per trip id, as `dedupe_trips` gives it, of rows that are cleaned and staged.

    Most ids occur once. Only the rows of the others are compared, which sorts and shuffles them whole.
    """
    repeated = cleaned.groupBy("trip_id").count().filter(F.col("count") > 1).select("trip_id")
    repeated = wh.stage(repeated, "repeated")
    if repeated.count() > SENT_IDS:
        return wh.stage(dedupe_trips(cleaned, priority=priority), "trips")
    repeated = F.broadcast(repeated)
    compared = wh.stage(dedupe_trips(cleaned.join(repeated, "trip_id", "left_semi"), priority=priority), "compared")
    return cleaned.join(repeated, "trip_id", "left_anti").select(*compared.columns).unionByName(compared)


def _fingerprint(raw: DataFrame) -> str:
    """A batch id that depends on the delivered rows only, so the same delivery keeps its id."""
    r = raw.agg(F.count("*"), F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)"))).first()
    return f"rows-{r[0]}-{abs(int(r[1] or 0)):x}"


def run_batch(wh: Warehouse, raw: DataFrame, at: dt.datetime | None = None, batch_id: str | None = None,
              priority: list[str] | None = None, check: bool = True, backup: bool = False) -> BatchResult:
    """Load one delivery of raw text rows into the warehouse (see module docstring).

    Without a `batch_id` the batch is named after its rows. `priority` lists raw
    columns that outrank the usual de-duplication order (a streamed batch passes
    source_file, so the latest file wins). With `backup` the rows that the batch replaces
    are kept, so that it can be withdrawn later. After a `ConstraintViolation` the
    scratch folders stay, so that its rows can be read, until `wh.cleanup()`.
    """
    at = at or _now()
    batch_id = batch_id or _fingerprint(raw)
    res = BatchResult(batch_id)
    wh.create_missing(at)

    accepted, rejected = split_rejects(raw)
    rejected = wh.stage(rejected, "rejects")
    res.rejected = rejected.count()
    backup_for = batch_id if backup else None
    changes = wh.batch_change("quarantine", "rejects", batch_id)
    # The batch never reads the staging table, so it is overwritten directly.
    wh.write("staging", accepted.select(*wh.schemas["staging"].fieldNames()))
    staged = wh.read("staging")

    cleaned = clean_trips(staged)
    cleaned = cleaned.select(*[c for c in cleaned.columns if c in {*TRIP_COLUMNS, *(priority or [])}])
    trips = _one_per_trip(wh, wh.stage(cleaned, "cleaned"), priority)
    if trips.isEmpty():
        wh.commit(changes, backup_for)
        wh.cleanup()
        return res

    changed: list[str] = []
    # dim_time: only unseen minutes.
    old_time = wh.read("dim_time")
    minutes = wh.stage(build_dim_time(trips).join(old_time.select("time_id"), "time_id", "left_anti"), "minutes")
    minutes = minutes.select(*wh.schemas["dim_time"].fieldNames())
    if not minutes.isEmpty():
        changes.append(wh.change("dim_time", "minutes", ADD))
        changed.append("dim_time")

    # dim_user_type: unseen names get the next ids.
    old_ut = wh.read("dim_user_type")
    new_ut = wh.stage(load_dim_user_type(trips, old_ut).join(old_ut.select("user_type_id"), "user_type_id",
                                                           "left_anti"), "user_types")
    new_ut = new_ut.select("user_type_id", "user_type_name")
    if not new_ut.isEmpty():
        changes.append(wh.change("dim_user_type", "user_types", ADD))
        changed.append("dim_user_type")
    ut = old_ut.unionByName(new_ut)

    # dim_station and dim_bike: ranked choice against the stored winners.
    dims = {"dim_time": old_time.unionByName(minutes), "dim_user_type": ut}
    for name, loader, visible in (("dim_station", load_dim_station, ["station_name"]),
                                  ("dim_bike", load_dim_bike, ["model"])):
        old = wh.read(name)
        cols = wh.schemas[name].fieldNames()
        dims[name] = wh.stage(loader(trips, old), name).select(*cols)
        any_change, visible_change = _changed_rows(old, dims[name], cols[0], cols[1:], visible)
        if visible_change:
            changed.append(name)
        if any_change:
            changes.append(wh.change(name, name))

    # fact: classify the batch and number new trips.
    fact = wh.read("fact_trip")
    first_load = fact.isEmpty()  # nothing to keep, nothing read from the target
    classified = classify_changes(fact.limit(0) if first_load else _stored_versions(wh, trips), resolve_fact_keys(trips, ut),
                                  "source_id", FACT_COMPARE, fact_period)
    if not first_load:
        classified = wh.stage(classified, "classified")
        counts = {r["change"]: r["count"] for r in classified.groupBy("change").count().collect()}
    else:
        counts = {INSERT: trips.count()}
    res.inserted, res.updated = counts.get(INSERT, 0), counts.get(UPDATE, 0)
    res.unchanged = counts.get("unchanged", 0)
    if res.inserted or res.updated:
        top = wh.last_id("fact_id", lambda: fact.agg(F.max("fact_id")).first()[0])
        fact_cols = wh.schemas["fact_trip"].fieldNames()
        inserts = assign_surrogate_keys(
            classified.filter(F.col("change") == INSERT).select(*[c for c in fact_cols if c != "fact_id"]),
            "fact_id", start_after=top)
        updates = classified.filter(F.col("change") == UPDATE).select(
            F.col("_old_fact_id").alias("fact_id"), *[c for c in fact_cols if c != "fact_id"])
        new_rows = inserts.select(*fact_cols)
        if not first_load:
            new_rows = new_rows.unionByName(updates.select(*fact_cols))
        names = ut.select("user_type_id", F.col("user_type_name").alias("user_type"))
        new_rows = wh.stage(new_rows.join(names, "user_type_id", "left"), "new_facts").select(*fact_cols)
        if check:
            # The rows about to be written (keys, ranges, references); dimension keys are
            # unique by construction (grouped), the user-type names are checked here.
            _gate({"dim_user_type": ut, "fact_trip": new_rows}, dims)

        months = new_rows.select("start_year", "start_month")
        if first_load:
            changes += wh.batch_change("change_log", "new_facts", batch_id, INSERTED_IMAGE)
        else:
            months = months.unionByName(classified.filter(F.col("change") == UPDATE).select(
                F.col("_old_start_year").alias("start_year"), F.col("_old_start_month").alias("start_month")))
            wh.stage(fact_change_set(classified, ut), "change_set")
            changes += wh.batch_change("change_log", "change_set", batch_id)
        touched = sorted({(r[0], r[1]) for r in months.distinct().collect()})
        res.touched_months = touched
        changed.append("fact_trip")
        changes.append(wh.last_id_change("fact_id", max(top, new_rows.agg(F.max("fact_id")).first()[0])))
        if not first_load:
            in_touched = F.struct("start_year", "start_month").isin(
                *[F.struct(F.lit(y), F.lit(m)) for y, m in touched])
            # New trips are not in the fact, so only changed ones are looked for.
            keep = _without(wh, fact.filter(in_touched), updates.select("source_id"), "source_id")
            wh.stage(keep.select(*fact_cols).unionByName(new_rows), "months")
        changes.append(wh.change("fact_trip", "new_facts" if first_load else "months", MONTHS, touched))
    if changed:
        changes.append(wh.touched(changed, at))
    if "fact_trip" in changed or "dim_station" in changed:
        wh.note_pending(batch_id)  # stored summaries hold station names too
    res.changed_tables = changed
    wh.commit(changes, backup_for)
    wh.cleanup()
    return res


def merge_batch(wh: Warehouse, raw: DataFrame, at: dt.datetime | None = None,
                batch_id: str | None = None, backup: bool = False) -> BatchResult:
    """Merge a revised delivery and bring every stored summary up to date.

    They are refreshed from the batch's logged change set (see `refresh_incremental`).
    """
    res = run_batch(wh, raw, at=at, batch_id=batch_id, backup=backup)
    refresh_pending(wh, res.batch_id, res.batch_id if backup else None)
    return res


def withdraw_batch(wh: Warehouse, batch_id: str) -> list[str]:
    """Undo a delivery that was merged with a backup, and all that came after it.

    The warehouse returns to its state before that delivery, stored summaries included. Returns the ids of
    the later batches, the earliest first: they have to be merged again.
    """
    missing = wh.pending(batch_id) != (0, 0)
    undone, restored = wh.withdraw(batch_id)
    stale = [n for n in stored_summaries(wh) if missing or f"summaries/{n}" not in restored]
    if stale:
        refresh_complete(wh, stale)
    return [b for b in reversed(undone) if b != batch_id]


def backfill(wh: Warehouse, raw: DataFrame, years: list[int], at: dt.datetime | None = None) -> list[BatchResult]:
    """Load the given years as successive batches, ascending, each merged on trip id.

    A batch is the rows whose source file lies in that year's directory
    (the text before the first slash); the filter is pushed to the scan.
    """
    out = []
    for y in sorted(years):
        part = raw.filter(F.col("source_file").startswith(f"{y}/"))
        out.append(run_batch(wh, part, at=at, batch_id=f"year-{y}"))
    return out


def load_archives(wh: Warehouse, archives: DataFrame, folder: str, at: dt.datetime | None = None) -> list[BatchResult]:
    """Unpack zipped archives into one folder per year under `folder`, then load year by year.

    `archives` has rows of (path, content) with paths `archives/<year>/<name>`.
    Trip files of the same name in several archives end up side by side. A later
    year's version of a trip replaces an earlier one. Each run unpacks into a folder
    of its own, so the job can be run again with the same `folder`.
    """
    root = f"{folder.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    write_year_folders(read_zipped_csv(archives), root)
    years = archives.select(F.regexp_extract("path", ARCHIVE_YEAR, 1).cast("int")).distinct().collect()
    out = []
    for year in sorted(r[0] for r in years if r[0] is not None):
        out.append(run_batch(wh, read_years(wh.spark, root, [year]).drop("year"), at=at, batch_id=f"year-{year}"))
    return out


def load_star_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {n: wh.read(n) for n in STAR_TABLES}


# ------------------------------------------------------------------ refresh

def refresh_complete(wh: Warehouse, names: list[str] | None = None, backup_for: str | None = None) -> dict[str, DataFrame]:
    """Recompute the named stored summaries (default: all five) from the stored star."""
    wh.recover()
    names = list(M.STORED_SUMMARIES) if names is None else names
    star = warehouse_star(wh)
    out = wh.write_summaries({name: M.STORED_SUMMARIES[name](star) for name in names}, backup_for)
    if set(stored_summaries(wh)) <= set(names):
        wh.clear_pending()
    return out


def stored_summaries(wh: Warehouse) -> list[str]:
    return [n for n in M.STORED_SUMMARIES if wh.exists(wh.summary_path(n))]


def refresh_pending(wh: Warehouse, batch_id: str, backup_for: str | None = None) -> None:
    """Bring the stored summaries up to date if any batch is not in them yet."""
    if wh.pending(batch_id) != (0, 0):
        refresh_incremental(wh, batch_id, backup_for)


def refresh_incremental(wh: Warehouse, batch_id: str, backup_for: str | None = None) -> dict[str, DataFrame]:
    """Apply one batch's logged change set to all stored summaries.

    That is right only if this batch alone is missing from them and was written in
    one go. In every other case (applied before, an earlier batch missing too, a
    load or refresh that stopped midway) they are recomputed completely.
    """
    names = stored_summaries(wh)
    if wh.pending(batch_id) != (1, 1):
        return refresh_complete(wh, names, backup_for)
    # Noted a second time: if this refresh stops midway, the next one starts from the fact.
    wh.note_pending(batch_id)
    changes = wh.read("change_log").filter(F.col("batch_id") == batch_id)
    star = warehouse_star(wh)
    out = wh.write_summaries({n: REFRESH[n](wh.read_summary(n), changes, star) for n in names}, backup_for)
    wh.clear_pending()
    return out


# ------------------------------------------------------------ strict (v1)

V1_SUMMARIES = {
    "temporal_summary": M.temporal_summary,
    "station_summary": M.station_summary,
    "user_summary": M.user_summary,
}


def run_strict_year(wh: Warehouse, raw: DataFrame, at: dt.datetime) -> None:
    """One year of the older strict job: typed staging, natural keys, upsert on trip id."""
    wh.create_missing(at)
    typed = dedupe_trips(clean_strict(raw))
    wh.write("staging", typed.select(*wh.schemas["staging"].fieldNames()))
    staged = wh.read("staging")
    changed, changes = [], []
    old_time = wh.read("dim_time")
    minutes = build_dim_time(staged, with_week=False).join(old_time.select("time_id"), "time_id", "left_anti")
    minutes = wh.stage(minutes, "minutes")
    if not minutes.isEmpty():
        changes.append(wh.change("dim_time", "minutes", ADD))
        changed.append("dim_time")
    old_st = wh.read("dim_station")
    new_st = wh.stage(load_dim_station(staged, old_st), "stations")
    if _changed_rows(old_st, new_st, "station_id", ["station_name", "name_real", "name_seen", "name_trip"])[0]:
        changes.append(wh.change("dim_station", "stations"))
        changed.append("dim_station")
    old_bike = wh.read("dim_bike")
    new_bike = wh.stage(staged.select("bike_id").distinct().join(old_bike, "bike_id", "left_anti"), "bikes")
    if not new_bike.isEmpty():
        changes.append(wh.change("dim_bike", "bikes", ADD))
        changed.append("dim_bike")
    old_ut = wh.read("dim_user_type")
    new_ut = wh.stage(load_dim_user_type(staged, old_ut).join(old_ut.select("user_type_id"), "user_type_id",
                                                            "left_anti"), "user_types")
    if not new_ut.isEmpty():
        changes.append(wh.change("dim_user_type", "user_types", ADD))
        changed.append("dim_user_type")
    ut = old_ut.unionByName(new_ut.select(*old_ut.columns))
    rows = resolve_fact_keys(staged, ut).withColumnRenamed("source_id", "trip_id")
    fact = wh.read("fact_trip")
    compare = [c for c in wh.schemas["fact_trip"].fieldNames() if c != "trip_id"]
    loaded = _stored_versions(wh, staged, "trip_id")
    classified = wh.stage(classify_changes(loaded, rows, "trip_id", compare, fact_period), "classified")
    cols = wh.schemas["fact_trip"].fieldNames()
    new_rows = wh.stage(classified.filter(F.col("change").isin(INSERT, UPDATE)).select(*cols), "new_facts")
    if not new_rows.isEmpty():
        months_old = classified.filter(F.col("change") == UPDATE).select(
            F.col("_old_start_year").alias("start_year"), F.col("_old_start_month").alias("start_month"))
        touched = sorted({(r[0], r[1]) for r in new_rows.select("start_year", "start_month")
                          .unionByName(months_old).distinct().collect()})
        ym = F.struct("start_year", "start_month")
        in_touched = ym.isin(*[F.struct(F.lit(y), F.lit(m)) for y, m in touched])
        keep = fact.filter(in_touched).join(new_rows.select("trip_id"), "trip_id", "left_anti")
        wh.stage(keep.select(*cols).unionByName(new_rows), "months")
        changes.append(wh.change("fact_trip", "months", MONTHS, touched))
        changed.append("fact_trip")
    if changed:
        changes.append(wh.touched(changed, at))
    wh.commit(changes)
    wh.drop_tables(["staging"])
    wh.cleanup()


def strict_star(wh: Warehouse) -> Star:
    """The v1 star seen through the report interface (source id = trip id)."""
    return Star(
        fact=lambda: wh.read("fact_trip").withColumnRenamed("trip_id", "source_id"),
        dim_time=lambda: wh.read("dim_time"),
        dim_station=lambda: wh.read("dim_station"),
        dim_bike=lambda: wh.read("dim_bike"),
        dim_user_type=lambda: wh.read("dim_user_type"),
    )


def run_strict(wh: Warehouse, raw: DataFrame, years: list[int], at: dt.datetime | None = None) -> dict:
    """The older whole job: strict yearly loads in ascending order, then complete v1 summaries."""
    at = at or _now()
    for y in sorted(years):
        run_strict_year(wh, raw.filter(F.col("source_file").startswith(f"{y}/")), at)
    star = strict_star(wh)
    return wh.write_summaries({n: fn(star) for n, fn in V1_SUMMARIES.items()})
