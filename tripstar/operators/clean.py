"""Quarantine, drop and repair rules for raw trip rows.

Every rule is a column predicate or a column repair, so `clean_trips` fuses
them into a single filter and projection: one scan, no shuffle, one
whole-stage-codegen span. Each rule is also exposed on its own as
`DataFrame -> DataFrame` taking column names, so it applies to other tables.

Rules run in this order and a dropped row counts under the first it fails:

1. width              a field is longer than its declared width (quarantined)
2. null_key           trip id, duration, start time or a station id is NULL
3. null_text_station  a station id is the text ``NULL``
4. malformed          ids, duration or start time fail their format or date
5. nonpositive        duration is not above 0

Kept rows are then repaired: a missing or malformed end becomes start plus
duration, NULL names, user types and models become ``UNKNOWN``, a bad bike
id becomes -1 and a fractional duration is rounded half up.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.functions.timekeys import (
    names_padded_minute,
    padded_minute,
    parse_any_minute,
    parse_loose_minute,
    parse_padded_minute,
)
from tripstar.sources.schemas import FIELD_WIDTHS, TRIP_FIELDS, TRIP_FIELDS_V1

UNKNOWN = "UNKNOWN"
NULL_TEXT = "NULL"

TRIP_ID_FORMAT = r"^\d{1,10}\z"
STATION_ID_FORMAT = r"^\d{1,6}\z"
BIKE_ID_FORMAT = r"^\d{1,6}\z"
DURATION_FORMAT = r"^\d{1,8}(\.\d+)?\z"
DIGITS = r"^\d+\z"
DECIMAL_TEXT = r"^\d+(\.\d+)?\z"

KEY_COLUMNS = ["trip_id", "trip_duration", "start_time", "start_station_id", "end_station_id"]
STATION_ID_COLUMNS = ["start_station_id", "end_station_id"]

DROP_RULES = ["width", "null_key", "null_text_station", "malformed", "nonpositive"]
REPAIR_RULES = [
    "end_time_imputed",
    "station_name_filled",
    "user_type_filled",
    "bike_id_defaulted",
    "model_filled",
    "duration_rounded",
]

CLEAN_COLUMNS = [
    "trip_id", "duration", "start_station_id", "start_time", "start_station_name",
    "end_station_id", "end_time", "end_station_name", "bike_id", "user_type", "model",
]


# ---------------------------------------------------------------- quarantine

def width_violation(fields: Iterable[str] = TRIP_FIELDS, widths: dict[str, int] = FIELD_WIDTHS) -> Column:
    """Name of the first field, in file order, longer than its width in UTF-8 bytes; else NULL."""
    return F.coalesce(*[
        F.when(F.octet_length(F.col(f)) > widths[f], F.lit(f)) for f in fields
    ])


def split_rejects(raw: DataFrame, fields: Iterable[str] = TRIP_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (accepted, rejected) by the declared widths.

    NULL and empty fields never fail. Rejected rows keep all their columns and
    gain `reason`, the first over-long column. The two outputs partition the
    input exactly, repeats included, so a load never fails on a wide record.
    """
    fields = [f for f in fields if f in raw.columns]
    reason = width_violation(fields)
    accepted = raw.filter(reason.isNull())
    rejected = raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return accepted, rejected


# --------------------------------------------------------------- drop rules

def blank_to_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Empty text counts as NULL, as the source database stores it."""
    cols = set(cols)
    return df.select(*[
        F.nullif(F.col(c), F.lit("")).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ])


def null_key_violation(cols: Iterable[str] = KEY_COLUMNS) -> Column:
    cols = list(cols)
    cond = F.col(cols[0]).isNull()
    for c in cols[1:]:
        cond = cond | F.col(c).isNull()
    return cond


def null_text_violation(cols: Iterable[str] = STATION_ID_COLUMNS) -> Column:
    cols = list(cols)
    cond = F.col(cols[0]) == NULL_TEXT
    for c in cols[1:]:
        cond = cond | (F.col(c) == NULL_TEXT)
    return F.coalesce(cond, F.lit(False))


def duration_decimal(col: str = "trip_duration") -> Column:
    return F.col(col).try_cast("decimal(30,15)")


def well_formed(
    trip_id: str = "trip_id",
    station_ids: Iterable[str] = STATION_ID_COLUMNS,
    duration: str = "trip_duration",
    start_time: str = "start_time",
) -> Column:
    """True if all required fields have their format; false or NULL for others, missing ones included."""
    ok = F.col(trip_id).rlike(TRIP_ID_FORMAT) & F.col(duration).rlike(DURATION_FORMAT)
    for s in station_ids:
        ok = ok & F.col(s).rlike(STATION_ID_FORMAT)
    return ok & names_padded_minute(F.col(start_time))


def malformed_violation(**cols) -> Column:
    """The opposite of `well_formed`, with the same arguments, and never NULL."""
    return ~F.coalesce(well_formed(**cols), F.lit(False))


def nonpositive_violation(duration: str = "trip_duration") -> Column:
    return ~F.coalesce(duration_decimal(duration) > 0, F.lit(False))


def drop_null_keys(df: DataFrame, cols: Iterable[str] = KEY_COLUMNS) -> DataFrame:
    """Drop a row if any required field is NULL."""
    return df.dropna(subset=list(cols))


def drop_null_literals(df: DataFrame, cols: Iterable[str] = STATION_ID_COLUMNS) -> DataFrame:
    """Drop a row if any of `cols` holds the text NULL."""
    return df.filter(~null_text_violation(cols))


def drop_malformed(df: DataFrame, **cols) -> DataFrame:
    """Keep digit ids, a decimal duration and a zero-padded start naming a real minute."""
    return df.filter(~malformed_violation(**cols))


def drop_nonpositive(df: DataFrame, col: str = "trip_duration") -> DataFrame:
    """Drop durations that are not above 0."""
    return df.filter(~nonpositive_violation(col))


def drop_rule(fields: Iterable[str] = TRIP_FIELDS) -> Column:
    """The first drop rule a (blank-normalised) raw row fails, or NULL if it is kept."""
    return (
        F.when(width_violation(fields).isNotNull(), "width")
        .when(null_key_violation(), "null_key")
        .when(null_text_violation(), "null_text_station")
        .when(malformed_violation(), "malformed")
        .when(nonpositive_violation(), "nonpositive")
    )


# ------------------------------------------------------------- repair rules

def impute_end_time(df: DataFrame, start: str = "start_time", end: str = "end_time",
                    duration: str = "trip_duration") -> DataFrame:
    """A NULL or malformed end becomes start + unrounded duration, cut to the minute.

    `start` must already be a timestamp. A well-formed end before the start stays.
    """
    minutes = F.floor(duration_decimal(duration) / 60).cast("int")
    imputed = F.timestamp_add("MINUTE", minutes, F.col(start))
    return df.withColumn(end, F.coalesce(parse_padded_minute(F.col(end)), imputed))


def fill_station_names(df: DataFrame, cols=("start_station_name", "end_station_name"),
                       paired: bool = False) -> DataFrame:
    """NULL station names become UNKNOWN; with `paired`, one NULL name blanks both."""
    if paired:
        any_null = null_key_violation(cols)
        return df.select(*[
            F.when(any_null, F.lit(UNKNOWN)).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
            for c in df.columns
        ])
    return df.fillna(UNKNOWN, subset=list(cols))


def fill_user_type(df: DataFrame, col: str = "user_type") -> DataFrame:
    """Surrounding spaces go; NULL becomes UNKNOWN."""
    return df.withColumn(col, F.coalesce(F.trim(F.col(col)), F.lit(UNKNOWN)))


def fill_bike_id(df: DataFrame, col: str = "bike_id") -> DataFrame:
    """A NULL or non-digit bike id (or one wider than 6 digits) becomes -1."""
    return df.withColumn(col, bike_id_value(F.col(col)))


def fill_model(df: DataFrame, col: str = "model") -> DataFrame:
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(UNKNOWN)))


def bike_id_value(c: Column) -> Column:
    return F.when(c.rlike(BIKE_ID_FORMAT), c.cast("int")).otherwise(F.lit(-1))


def rounded_duration(col: str = "trip_duration") -> Column:
    """Seconds rounded half up: 0.4 gives 0, 12.5 gives 13."""
    return F.round(duration_decimal(col), 0).cast("long")


# -------------------------------------------------------------- composition

def _kept_raw(raw: DataFrame) -> DataFrame:
    """The raw rows that break no drop rule.

    A missing, blank or `NULL` key is not well formed, so two conditions stand for all rules after the width.
    The generated code must stay small: the JVM compiles no method above 8000 bytes, and runs it many times slower.
    """
    accepted, _ = split_rejects(raw)
    df = accepted.filter(well_formed() & (duration_decimal() > 0))
    df = blank_to_null(df, [f for f in TRIP_FIELDS if f in df.columns and f not in KEY_COLUMNS])
    if "model" not in df.columns:
        df = df.withColumn("model", F.lit(None).cast("string"))
    return df


def clean_trips(raw: DataFrame) -> DataFrame:
    """Drop and repair raw trip rows and type them; one output row per kept raw row.

    The whole rule chain is a single filter plus projection over the scan.
    Repeated rows stay; use `dedupe_trips` for one row per trip.
    """
    kept = _kept_raw(raw)
    start = padded_minute(F.col("start_time"))  # kept rows have a well-formed one
    minutes = F.floor(duration_decimal() / 60).cast("int")
    end = F.coalesce(parse_padded_minute(F.col("end_time")),
                     F.timestamp_add("MINUTE", minutes, start))
    cols = [
        F.col("trip_id").cast("long").alias("trip_id"),
        rounded_duration().alias("duration"),
        F.col("start_station_id").cast("int").alias("start_station_id"),
        start.alias("start_time"),
        F.coalesce(F.col("start_station_name"), F.lit(UNKNOWN)).alias("start_station_name"),
        F.col("end_station_id").cast("int").alias("end_station_id"),
        end.alias("end_time"),
        F.coalesce(F.col("end_station_name"), F.lit(UNKNOWN)).alias("end_station_name"),
        bike_id_value(F.col("bike_id")).alias("bike_id"),
        F.coalesce(F.trim(F.col("user_type")), F.lit(UNKNOWN)).alias("user_type"),
        F.coalesce(F.col("model"), F.lit(UNKNOWN)).alias("model"),
    ]
    if "source_file" in kept.columns:
        cols.append(F.col("source_file"))
    return kept.select(*cols)


def clean_strict(raw: DataFrame) -> DataFrame:
    """Older strict policy: keep complete rows only, type them, repair nothing.

    Each of the ten v1 fields must be neither NULL nor the text NULL; ids are
    digits, duration a positive decimal, and both times `M/D/YYYY H:MM` naming
    a real minute (leading zeros optional). Duration rounds half up and the
    user type is trimmed. The model field is not read.
    """
    accepted, _ = split_rejects(raw)
    df = accepted
    # A missing, blank or `NULL` field fails its format; the others have none.
    complete = F.lit(True)
    for f in ("start_station_name", "end_station_name", "user_type"):
        complete = complete & ~F.col(f).isin("", NULL_TEXT)
    start = parse_loose_minute(F.col("start_time"))
    end = parse_loose_minute(F.col("end_time"))
    trip_id = F.col("trip_id").try_cast("long")
    s_id = F.col("start_station_id").try_cast("int")
    e_id = F.col("end_station_id").try_cast("int")
    bike = F.col("bike_id").try_cast("int")
    dec = duration_decimal()
    ok = (
        complete
        & F.col("trip_id").rlike(DIGITS) & trip_id.isNotNull()
        & F.col("start_station_id").rlike(DIGITS) & s_id.isNotNull()
        & F.col("end_station_id").rlike(DIGITS) & e_id.isNotNull()
        & F.col("bike_id").rlike(DIGITS) & bike.isNotNull()
        & F.col("trip_duration").rlike(DECIMAL_TEXT) & (dec > 0)
        & start.isNotNull() & end.isNotNull()
    )
    cols = [
        trip_id.alias("trip_id"),
        F.round(dec, 0).cast("long").alias("duration"),
        s_id.alias("start_station_id"),
        start.alias("start_time"),
        F.col("start_station_name"),
        e_id.alias("end_station_id"),
        end.alias("end_time"),
        F.col("end_station_name"),
        bike.alias("bike_id"),
        F.trim(F.col("user_type")).alias("user_type"),
    ]
    if "source_file" in df.columns:
        cols.append(F.col("source_file"))
    return df.filter(ok).select(*cols)


def standardize_timestamps(raw: DataFrame, cols=("start_time", "end_time")) -> DataFrame:
    """One row per distinct non-NULL time text of `cols`, with its wall-clock minute.

    Opt-in repair for mixed formats (padded or unpadded US form, ISO form,
    optional seconds). Unparseable text keeps a NULL `ts`.
    """
    texts = raw.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("text"))
    distinct = texts.filter(F.col("text").isNotNull()).distinct()
    return distinct.select("text", parse_any_minute(F.col("text")).alias("ts"))


MODEL_SINCE = "2024-02-01 00:00:00"


def model_availability(trips: DataFrame, since: str = MODEL_SINCE) -> DataFrame:
    """Model as the source can carry it: NULL before `since`, else the cleaned model."""
    cutoff = F.lit(since).cast("timestamp_ntz")
    return trips.select(
        "trip_id", "start_time",
        F.when(F.col("start_time") >= cutoff, F.coalesce(F.col("model"), F.lit(UNKNOWN))).alias("model"),
    )


def quality_report(raw: DataFrame) -> DataFrame:
    """Rows dropped and repaired per rule, in a single pass over the batch.

    A dropped row counts under the first rule it fails; a kept row under every
    repair that changed it. Returns eleven rows (rule, kind, rows), zeros
    included; dropped counts plus kept rows equal the input rows.
    """
    df = blank_to_null(raw, [f for f in TRIP_FIELDS if f in raw.columns])
    if "model" not in df.columns:
        df = df.withColumn("model", F.lit(None).cast("string"))
    rule = drop_rule()
    kept = rule.isNull()
    repairs = {
        "end_time_imputed": parse_padded_minute(F.col("end_time")).isNull(),
        "station_name_filled": F.col("start_station_name").isNull() | F.col("end_station_name").isNull(),
        "user_type_filled": F.col("user_type").isNull(),
        "bike_id_defaulted": ~F.coalesce(F.col("bike_id").rlike(BIKE_ID_FORMAT), F.lit(False)),
        "model_filled": F.col("model").isNull(),
        "duration_rounded": F.col("trip_duration").contains("."),
    }
    aggs = [F.count_if(F.coalesce(rule == r, F.lit(False))).alias(r) for r in DROP_RULES]
    aggs += [F.count_if(kept & F.coalesce(c, F.lit(False))).alias(r) for r, c in repairs.items()]
    counts = df.agg(*aggs)
    entries = [(r, "dropped") for r in DROP_RULES] + [(r, "repaired") for r in REPAIR_RULES]
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(k).alias("kind"), F.col(r).cast("long").alias("rows"))
        for r, k in entries
    ])).alias("e")).select("e.*")


# Reference SQL (DuckDB) for tests; bodies follow tripstar/plans/star_reference.sql.
SPLIT_REJECTS_SQL = """
SELECT * FROM (
    SELECT *, CASE
        WHEN strlen(trip_id) > 15 THEN 'trip_id'
        WHEN strlen(trip_duration) > 15 THEN 'trip_duration'
        WHEN strlen(start_station_id) > 15 THEN 'start_station_id'
        WHEN strlen(start_time) > 50 THEN 'start_time'
        WHEN strlen(start_station_name) > 100 THEN 'start_station_name'
        WHEN strlen(end_station_id) > 15 THEN 'end_station_id'
        WHEN strlen(end_time) > 50 THEN 'end_time'
        WHEN strlen(end_station_name) > 100 THEN 'end_station_name'
        WHEN strlen(bike_id) > 15 THEN 'bike_id'
        WHEN strlen(user_type) > 50 THEN 'user_type'
        WHEN strlen(model) > 50 THEN 'model'
    END AS reason
    FROM ridership
) WHERE reason IS NOT NULL
"""

CLEAN_TRIPS_SQL = "SELECT * FROM cleaned"

CLEAN_STRICT_SQL = """
SELECT
    CAST(trip_id AS BIGINT) AS trip_id,
    CAST(round(TRY_CAST(trip_duration AS DECIMAL(30, 15)), 0) AS BIGINT) AS duration,
    CAST(start_station_id AS INTEGER) AS start_station_id,
    try_strptime(start_time, '%m/%d/%Y %H:%M') AS start_time,
    start_station_name,
    CAST(end_station_id AS INTEGER) AS end_station_id,
    try_strptime(end_time, '%m/%d/%Y %H:%M') AS end_time,
    end_station_name,
    CAST(bike_id AS INTEGER) AS bike_id,
    trim(user_type, ' ') AS user_type,
    source_file
FROM within_width
WHERE trip_id IS NOT NULL AND trip_duration IS NOT NULL AND start_station_id IS NOT NULL
  AND start_time IS NOT NULL AND start_station_name IS NOT NULL AND end_station_id IS NOT NULL
  AND end_time IS NOT NULL AND end_station_name IS NOT NULL AND bike_id IS NOT NULL AND user_type IS NOT NULL
  AND trip_id <> 'NULL' AND trip_duration <> 'NULL' AND start_station_id <> 'NULL' AND start_time <> 'NULL'
  AND start_station_name <> 'NULL' AND end_station_id <> 'NULL' AND end_time <> 'NULL'
  AND end_station_name <> 'NULL' AND bike_id <> 'NULL' AND user_type <> 'NULL'
  AND regexp_full_match(trip_id, '[0-9]+') AND TRY_CAST(trip_id AS BIGINT) IS NOT NULL
  AND regexp_full_match(start_station_id, '[0-9]+') AND TRY_CAST(start_station_id AS INTEGER) IS NOT NULL
  AND regexp_full_match(end_station_id, '[0-9]+') AND TRY_CAST(end_station_id AS INTEGER) IS NOT NULL
  AND regexp_full_match(bike_id, '[0-9]+') AND TRY_CAST(bike_id AS INTEGER) IS NOT NULL
  AND regexp_full_match(trip_duration, '[0-9]+(\\.[0-9]+)?')
  AND TRY_CAST(trip_duration AS DECIMAL(30, 15)) > 0
  AND regexp_full_match(start_time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
  AND try_strptime(start_time, '%m/%d/%Y %H:%M') IS NOT NULL
  AND regexp_full_match(end_time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
  AND try_strptime(end_time, '%m/%d/%Y %H:%M') IS NOT NULL
"""

STANDARDIZE_TIMESTAMPS_SQL = """
SELECT text, coalesce(
    CASE WHEN regexp_full_match(text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(text, '%m/%d/%Y %H:%M') END,
    CASE WHEN regexp_full_match(text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-5][0-9]')
         THEN date_trunc('minute', try_strptime(text, '%m/%d/%Y %H:%M:%S')) END,
    CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
         THEN try_strptime(text, '%Y-%m-%d %H:%M') END,
    CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
         THEN date_trunc('minute', try_strptime(text, '%Y-%m-%d %H:%M:%S')) END
) AS ts
FROM (SELECT start_time AS text FROM ridership UNION SELECT end_time FROM ridership)
WHERE text IS NOT NULL
"""

MODEL_AVAILABILITY_SQL = """
SELECT trip_id, start_time,
       CASE WHEN start_time >= TIMESTAMP '2024-02-01 00:00:00' THEN model END AS model
FROM trips
"""

QUALITY_REPORT_SQL = """
, classified AS (
    SELECT *,
        CASE
            WHEN coalesce(strlen(trip_id), 0) > 15 OR coalesce(strlen(trip_duration), 0) > 15
              OR coalesce(strlen(start_station_id), 0) > 15 OR coalesce(strlen(start_time), 0) > 50
              OR coalesce(strlen(start_station_name), 0) > 100 OR coalesce(strlen(end_station_id), 0) > 15
              OR coalesce(strlen(end_time), 0) > 50 OR coalesce(strlen(end_station_name), 0) > 100
              OR coalesce(strlen(bike_id), 0) > 15 OR coalesce(strlen(user_type), 0) > 50
              OR coalesce(strlen(model), 0) > 50 THEN 'width'
            WHEN trip_id IS NULL OR trip_duration IS NULL OR start_time IS NULL
              OR start_station_id IS NULL OR end_station_id IS NULL THEN 'null_key'
            WHEN start_station_id = 'NULL' OR end_station_id = 'NULL' THEN 'null_text_station'
            WHEN NOT (regexp_full_match(trip_id, '[0-9]{1,10}')
                      AND regexp_full_match(start_station_id, '[0-9]{1,6}')
                      AND regexp_full_match(end_station_id, '[0-9]{1,6}')
                      AND regexp_full_match(trip_duration, '[0-9]{1,8}(\\.[0-9]+)?')
                      AND regexp_full_match(start_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                      AND try_strptime(start_time, '%m/%d/%Y %H:%M') IS NOT NULL) THEN 'malformed'
            WHEN NOT coalesce(TRY_CAST(trip_duration AS DECIMAL(30, 15)) > 0, false) THEN 'nonpositive'
        END AS rule,
        coalesce(regexp_full_match(end_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                 AND try_strptime(end_time, '%m/%d/%Y %H:%M') IS NOT NULL, false) AS end_ok
    FROM raw_n
),
counted AS (
    SELECT rule, count(*) AS n FROM classified WHERE rule IS NOT NULL GROUP BY rule
    UNION ALL SELECT 'end_time_imputed', count(*) FILTER (WHERE NOT end_ok) FROM classified WHERE rule IS NULL
    UNION ALL SELECT 'station_name_filled',
        count(*) FILTER (WHERE start_station_name IS NULL OR end_station_name IS NULL)
        FROM classified WHERE rule IS NULL
    UNION ALL SELECT 'user_type_filled', count(*) FILTER (WHERE user_type IS NULL) FROM classified WHERE rule IS NULL
    UNION ALL SELECT 'bike_id_defaulted',
        count(*) FILTER (WHERE NOT coalesce(regexp_full_match(bike_id, '[0-9]{1,6}'), false))
        FROM classified WHERE rule IS NULL
    UNION ALL SELECT 'model_filled', count(*) FILTER (WHERE model IS NULL) FROM classified WHERE rule IS NULL
    UNION ALL SELECT 'duration_rounded', count(*) FILTER (WHERE contains(trip_duration, '.'))
        FROM classified WHERE rule IS NULL
)
SELECT r.rule, r.kind, CAST(coalesce(c.n, 0) AS BIGINT) AS rows
FROM (VALUES ('width', 'dropped'), ('null_key', 'dropped'), ('null_text_station', 'dropped'),
             ('malformed', 'dropped'), ('nonpositive', 'dropped'), ('end_time_imputed', 'repaired'),
             ('station_name_filled', 'repaired'), ('user_type_filled', 'repaired'),
             ('bike_id_defaulted', 'repaired'), ('model_filled', 'repaired'),
             ('duration_rounded', 'repaired')) r(rule, kind)
LEFT JOIN counted c USING (rule)
"""
