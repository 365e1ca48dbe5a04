-- The trip star of one batch load, written independently in DuckDB SQL.
-- It is the reference the Spark operators are tested against: a chain of
-- common table expressions over the delivered `ridership` table that ends
-- in `trips` (cleaned, de-duplicated), `fact`, `dim_station`, `dim_bike`,
-- `dim_user_type` and `dim_time`. A query body is appended after it.
WITH raw_n AS (
    SELECT
        nullif(trip_id, '') AS trip_id,
        nullif(trip_duration, '') AS trip_duration,
        nullif(start_station_id, '') AS start_station_id,
        nullif(start_time, '') AS start_time,
        nullif(start_station_name, '') AS start_station_name,
        nullif(end_station_id, '') AS end_station_id,
        nullif(end_time, '') AS end_time,
        nullif(end_station_name, '') AS end_station_name,
        nullif(bike_id, '') AS bike_id,
        nullif(user_type, '') AS user_type,
        nullif(model, '') AS model,
        source_file
    FROM ridership
),
within_width AS (
    SELECT * FROM raw_n
    WHERE coalesce(strlen(trip_id), 0) <= 15
      AND coalesce(strlen(trip_duration), 0) <= 15
      AND coalesce(strlen(start_station_id), 0) <= 15
      AND coalesce(strlen(start_time), 0) <= 50
      AND coalesce(strlen(start_station_name), 0) <= 100
      AND coalesce(strlen(end_station_id), 0) <= 15
      AND coalesce(strlen(end_time), 0) <= 50
      AND coalesce(strlen(end_station_name), 0) <= 100
      AND coalesce(strlen(bike_id), 0) <= 15
      AND coalesce(strlen(user_type), 0) <= 50
      AND coalesce(strlen(model), 0) <= 50
),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(start_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
             THEN try_strptime(start_time, '%m/%d/%Y %H:%M') END AS start_ts,
        CASE WHEN regexp_full_match(end_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
             THEN try_strptime(end_time, '%m/%d/%Y %H:%M') END AS end_ts,
        TRY_CAST(trip_duration AS DECIMAL(30, 15)) AS dur_dec
    FROM within_width
),
kept AS (
    SELECT * FROM parsed
    WHERE trip_id IS NOT NULL AND trip_duration IS NOT NULL AND start_time IS NOT NULL
      AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
      AND start_station_id <> 'NULL' AND end_station_id <> 'NULL'
      AND regexp_full_match(trip_id, '[0-9]{1,10}')
      AND regexp_full_match(start_station_id, '[0-9]{1,6}')
      AND regexp_full_match(end_station_id, '[0-9]{1,6}')
      AND regexp_full_match(trip_duration, '[0-9]{1,8}(\.[0-9]+)?')
      AND start_ts IS NOT NULL
      AND dur_dec > 0
),
cleaned AS (
    SELECT
        CAST(trip_id AS BIGINT) AS trip_id,
        CAST(round(dur_dec, 0) AS BIGINT) AS duration,
        CAST(start_station_id AS INTEGER) AS start_station_id,
        start_ts AS start_time,
        coalesce(start_station_name, 'UNKNOWN') AS start_station_name,
        CAST(end_station_id AS INTEGER) AS end_station_id,
        coalesce(end_ts, start_ts + to_minutes(CAST(floor(dur_dec / 60) AS BIGINT))) AS end_time,
        coalesce(end_station_name, 'UNKNOWN') AS end_station_name,
        CASE WHEN regexp_full_match(bike_id, '[0-9]{1,6}') THEN CAST(bike_id AS INTEGER) ELSE -1 END AS bike_id,
        coalesce(trim(user_type, ' '), 'UNKNOWN') AS user_type,
        coalesce(model, 'UNKNOWN') AS model,
        source_file
    FROM kept
),
trips AS (
    SELECT trip_id, duration, start_station_id, start_time, start_station_name, end_station_id,
           end_time, end_station_name, bike_id, user_type, model
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY trip_id
            ORDER BY start_time DESC, duration DESC, end_time DESC, start_station_id DESC,
                     end_station_id DESC, bike_id DESC, user_type DESC, model DESC,
                     start_station_name DESC, end_station_name DESC) AS rn
        FROM cleaned
    ) WHERE rn = 1
),
dim_user_type AS (
    SELECT CAST(row_number() OVER (ORDER BY user_type) AS INTEGER) AS user_type_id, user_type AS user_type_name
    FROM (SELECT DISTINCT user_type FROM trips)
),
station_candidates AS (
    SELECT start_station_id AS station_id, start_station_name AS name, start_time, trip_id FROM trips
    UNION ALL
    SELECT end_station_id, end_station_name, start_time, trip_id FROM trips
),
dim_station AS (
    SELECT station_id, CASE WHEN name IN ('UNKNOWN', 'NULL') THEN 'UNKNOWN' ELSE name END AS station_name
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY station_id
            ORDER BY (name NOT IN ('UNKNOWN', 'NULL')) DESC, start_time DESC, trip_id DESC, name DESC) AS rn
        FROM station_candidates
    ) WHERE rn = 1
),
dim_bike AS (
    SELECT bike_id, CASE WHEN known THEN model ELSE 'UNKNOWN' END AS model
    FROM (
        SELECT bike_id, model, (model <> 'UNKNOWN' AND bike_id <> -1) AS known,
               row_number() OVER (
                   PARTITION BY bike_id
                   ORDER BY (model <> 'UNKNOWN' AND bike_id <> -1) DESC, start_time DESC, trip_id DESC,
                            model DESC) AS rn
        FROM trips
    ) WHERE rn = 1
),
dim_time AS (
    SELECT
        CAST(year(ts) AS BIGINT) * 100000000 + month(ts) * 1000000 + day(ts) * 10000
            + hour(ts) * 100 + minute(ts) AS time_id,
        ts,
        CAST(year(ts) AS INTEGER) AS year, CAST(quarter(ts) AS INTEGER) AS quarter,
        CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
        CAST(weekofyear(ts) AS INTEGER) AS week, CAST(dayofweek(ts) + 1 AS INTEGER) AS weekday,
        CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute
    FROM (SELECT start_time AS ts FROM trips UNION SELECT end_time FROM trips)
),
fact AS (
    SELECT
        t.trip_id AS source_id,
        t.duration,
        CAST(year(t.start_time) AS BIGINT) * 100000000 + month(t.start_time) * 1000000
            + day(t.start_time) * 10000 + hour(t.start_time) * 100 + minute(t.start_time) AS start_time_id,
        CAST(year(t.end_time) AS BIGINT) * 100000000 + month(t.end_time) * 1000000
            + day(t.end_time) * 10000 + hour(t.end_time) * 100 + minute(t.end_time) AS end_time_id,
        t.start_station_id, t.end_station_id, t.bike_id, u.user_type_id, u.user_type_name,
        CAST(year(t.start_time) AS INTEGER) AS start_year, CAST(month(t.start_time) AS INTEGER) AS start_month,
        t.start_time
    FROM trips t JOIN dim_user_type u ON t.user_type = u.user_type_name
),
fact_time AS (
    SELECT f.*, d.year, d.quarter, d.month, d.day, d.week, d.weekday, d.hour
    FROM fact f JOIN dim_time d ON f.start_time_id = d.time_id
)
