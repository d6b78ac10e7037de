"""DuckDB SQL stating what the mart's declarative jobs return.

Each constant is a complete query over the input tables registered as views
under their own names (`trip_records`, `trip_records_legacy`, `file_loads`,
`payment_types`, `rate_codes`, `taxi_zones`). They are written independently of
the Spark code, from the table semantics, and the tests compare each job with
its query. Amounts are summed as DECIMAL(18,2), exact to the cent.
"""

from __future__ import annotations

# Shared building blocks: landed rows of both layouts, the raw table, the date
# dimensions and the one-pass fact.
_BASE = """
WITH landed AS (
    SELECT CAST(VendorID AS INTEGER) AS vendorid,
           CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
           CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
           CAST(passenger_count AS INTEGER) AS passenger_count,
           trip_distance,
           CAST(PULocationID AS INTEGER) AS pulocationid,
           CAST(DOLocationID AS INTEGER) AS dolocationid,
           CAST(RatecodeID AS INTEGER) AS ratecodeid,
           store_and_fwd_flag,
           CAST(payment_type AS INTEGER) AS payment_type,
           fare_amount, extra, mta_tax, improvement_surcharge, tip_amount, tolls_amount,
           total_amount, congestion_surcharge, Airport_fee AS airport_fee,
           source_file
    FROM trip_records
    UNION ALL
    SELECT CAST(VendorID AS INTEGER),
           make_timestamp(tpep_pickup_datetime),
           make_timestamp(tpep_dropoff_datetime),
           CAST(round(passenger_count) AS INTEGER),
           trip_distance,
           CAST(PULocationID AS INTEGER),
           CAST(DOLocationID AS INTEGER),
           CAST(round(RatecodeID) AS INTEGER),
           store_and_fwd_flag,
           CAST(payment_type AS INTEGER),
           fare_amount, extra, mta_tax, improvement_surcharge, tip_amount, tolls_amount,
           total_amount, congestion_surcharge, airport_fee,
           source_file
    FROM trip_records_legacy
),
first_loads AS (
    SELECT source_file, load_timestamp
    FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY load_timestamp, load_id) AS rn
          FROM file_loads)
    WHERE rn = 1
),
raw_trips AS (
    SELECT l.vendorid, l.tpep_pickup_datetime, l.tpep_dropoff_datetime, l.passenger_count,
           l.trip_distance, l.pulocationid, l.dolocationid, l.ratecodeid, l.store_and_fwd_flag,
           l.payment_type, l.fare_amount, l.extra, l.mta_tax, l.improvement_surcharge,
           l.tip_amount, l.tolls_amount, l.total_amount, l.congestion_surcharge, l.airport_fee,
           f.load_timestamp
    FROM landed l JOIN first_loads f ON f.source_file = l.source_file
),
dim_pickup_date AS (
    SELECT md5(strftime(t, '%Y-%m-%d %H:%M:%S.%g')) AS datetime_id, t AS datetime,
           CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
           CAST(day(t) AS INTEGER) AS day, CAST(dayofweek(t) AS INTEGER) AS weekday,
           CAST(hour(t) AS INTEGER) AS hour, CAST(minute(t) AS INTEGER) AS minute,
           CAST(second(t) AS INTEGER) AS second
    FROM (SELECT DISTINCT tpep_pickup_datetime AS t FROM raw_trips WHERE tpep_pickup_datetime IS NOT NULL)
),
dim_dropoff_date AS (
    SELECT md5(strftime(t, '%Y-%m-%d %H:%M:%S.%g')) AS datetime_id, t AS datetime,
           CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
           CAST(day(t) AS INTEGER) AS day, CAST(dayofweek(t) AS INTEGER) AS weekday,
           CAST(hour(t) AS INTEGER) AS hour, CAST(minute(t) AS INTEGER) AS minute,
           CAST(second(t) AS INTEGER) AS second
    FROM (SELECT DISTINCT tpep_dropoff_datetime AS t FROM raw_trips WHERE tpep_dropoff_datetime IS NOT NULL)
),
fct_trips AS (
    SELECT DISTINCT r.vendorid,
           md5(strftime(r.tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S.%g')) AS pickup_datetime_id,
           md5(strftime(r.tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S.%g')) AS dropoff_datetime_id,
           r.pulocationid, r.dolocationid, r.payment_type, r.ratecodeid, r.passenger_count,
           r.trip_distance, r.store_and_fwd_flag, r.fare_amount, r.extra, r.mta_tax,
           r.improvement_surcharge, r.tip_amount, r.tolls_amount, r.congestion_surcharge,
           r.airport_fee, r.total_amount, r.load_timestamp
    FROM raw_trips r
    JOIN payment_types p ON p.id = r.payment_type
    WHERE r.ratecodeid IN (SELECT id FROM rate_codes)
      AND r.pulocationid IN (SELECT LocationID FROM taxi_zones)
      AND r.dolocationid IN (SELECT LocationID FROM taxi_zones)
      AND r.trip_distance > 0
      AND r.tpep_pickup_datetime < r.tpep_dropoff_datetime
      AND r.fare_amount >= 0 AND r.extra >= 0 AND r.mta_tax >= 0
      AND r.improvement_surcharge >= 0 AND r.tip_amount >= 0 AND r.tolls_amount >= 0
      AND r.total_amount >= 0 AND r.congestion_surcharge >= 0 AND r.airport_fee >= 0
      AND (upper(p.name) <> 'CASH' OR r.tip_amount = 0)
)
"""

SCAN_TRIP_FILES_SQL = _BASE + "SELECT * FROM landed"

RAW_TRIPS_SQL = _BASE + "SELECT * FROM raw_trips"

DISCOVER_NEW_TRIP_FILES_SQL = (
    _BASE
    + """
SELECT source_file, substr(source_file, strpos(source_file, 'yellow_tripdata_') + 16, 7) AS month,
       count(*) AS landed_rows
FROM landed
WHERE source_file NOT IN (SELECT source_file FROM file_loads)
GROUP BY source_file
"""
)

# Trips that the monthly run for November 2024 adds, but for their load stamp: the fact's rules over
# the files of that month that no load names.
LAGGED_MONTH_TRIPS_SQL = (
    _BASE.replace(
        "FROM landed l JOIN first_loads f ON f.source_file = l.source_file",
        "FROM landed l CROSS JOIN (SELECT TIMESTAMP '2025-04-20' AS load_timestamp) f\n"
        "    WHERE substr(l.source_file, strpos(l.source_file, 'yellow_tripdata_') + 16, 7) = '2024-11'\n"
        "      AND l.source_file NOT IN (SELECT source_file FROM file_loads)",
    )
    + "SELECT * EXCLUDE (load_timestamp) FROM fct_trips"
)

_TRIP_FIELDS = [
    "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "pulocationid", "dolocationid", "ratecodeid", "store_and_fwd_flag", "payment_type", "fare_amount",
    "extra", "mta_tax", "improvement_surcharge", "tip_amount", "tolls_amount", "total_amount",
    "congestion_surcharge", "airport_fee",
]

PROFILE_LANDED_MONTHS_SQL = (
    _BASE
    + """, months AS (
    SELECT *, substr(source_file, strpos(source_file, 'yellow_tripdata_') + 16, 7) AS month
    FROM landed WHERE contains(source_file, 'yellow_tripdata_')
), profile AS ("""
    + " UNION ALL ".join(
        f"""
    SELECT month, '{field}' AS field, count(*) AS landed_rows,
           (count(*) - count({field})) / count(*) AS null_share,
           count(DISTINCT {field}) AS distinct_values,
           count(DISTINCT {field}) FILTER (WHERE month = first_month) AS new_values
    FROM (SELECT month, {field}, min(month) OVER (PARTITION BY {field}) AS first_month FROM months)
    GROUP BY month"""
        for field in _TRIP_FIELDS
    )
    + """
)
SELECT month, field, landed_rows, null_share,
       lag(null_share) OVER (PARTITION BY field ORDER BY month) AS null_share_before,
       distinct_values, new_values
FROM profile
"""
)

LOAD_AUDIT_SQL = (
    _BASE
    + """
SELECT l.load_id, l.source_file, l.load_timestamp, l.rn = 1 AS first_load,
       CASE WHEN l.rn = 1 THEN coalesce(c.n, 0) ELSE 0 END AS appended
FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY load_timestamp, load_id) AS rn
      FROM file_loads) l
LEFT JOIN (SELECT source_file, count(*) AS n FROM landed GROUP BY source_file) c
       ON c.source_file = l.source_file
"""
)

DIM_PICKUP_DATE_SQL = _BASE + "SELECT * FROM dim_pickup_date"
DIM_DROPOFF_DATE_SQL = _BASE + "SELECT * FROM dim_dropoff_date"
FCT_TRIPS_SQL = _BASE + "SELECT * FROM fct_trips"

DIM_PAYMENT_TYPE_SQL = "SELECT id, name FROM payment_types"
DIM_RATE_CODE_SQL = "SELECT id, name FROM rate_codes"
DIM_TAXI_ZONE_SQL = (
    "SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone FROM taxi_zones"
)

TRIPS_PER_PAYMENT_METHOD_SQL = (
    _BASE
    + """
SELECT p.name AS payment_method, count(*) AS total_trips
FROM fct_trips f JOIN payment_types p ON p.id = f.payment_type
GROUP BY p.name
"""
)

TOTAL_AMOUNT_PER_ZONE_SQL = (
    _BASE
    + """
SELECT z.Borough AS borough, z.Zone AS zone, z.service_zone,
       CAST(sum(CAST(f.total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_amount
FROM fct_trips f JOIN taxi_zones z ON z.LocationID = f.pulocationid
GROUP BY 1, 2, 3
"""
)

TOTAL_AMOUNT_PER_MONTH_SQL = (
    _BASE
    + """
SELECT d.month AS month_num,
       CASE d.month WHEN 1 THEN 'JAN' WHEN 2 THEN 'FEB' WHEN 3 THEN 'MAR' WHEN 4 THEN 'APR'
                    WHEN 5 THEN 'MAY' WHEN 6 THEN 'JUN' WHEN 7 THEN 'JUL' WHEN 8 THEN 'AUG'
                    WHEN 9 THEN 'SEP' WHEN 10 THEN 'OCT' WHEN 11 THEN 'NOV' WHEN 12 THEN 'DEC' END
           AS month_name,
       CAST(sum(CAST(f.total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_amount
FROM fct_trips f JOIN dim_pickup_date d ON d.datetime_id = f.pickup_datetime_id
GROUP BY d.month
"""
)

ZONE_REVENUE_BY_MONTH_SQL = (
    _BASE
    + """
SELECT z.Borough AS borough, z.Zone AS zone, z.service_zone, d.year, d.month,
       count(*) AS total_trips,
       CAST(sum(CAST(f.total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_amount
FROM fct_trips f
JOIN dim_pickup_date d ON d.datetime_id = f.pickup_datetime_id
JOIN taxi_zones z ON z.LocationID = f.pulocationid
GROUP BY 1, 2, 3, 4, 5
"""
)

# Valid trips of files of their own month or the next, each counted once. Here the fact holds the times themselves.
HOURLY_ZONE_REVENUE_SQL = (
    _BASE.replace(
        "FROM landed l JOIN first_loads f ON f.source_file = l.source_file",
        "FROM landed l CROSS JOIN (SELECT TIMESTAMP '2025-01-01' AS load_timestamp) f\n"
        "    WHERE substr(l.source_file, strpos(l.source_file, 'yellow_tripdata_') + 16, 7) IN (\n"
        "        strftime(l.tpep_pickup_datetime, '%Y-%m'),\n"
        "        strftime(date_trunc('month', l.tpep_pickup_datetime) + INTERVAL 1 MONTH, '%Y-%m'))",
    )
    .replace("md5(strftime(r.tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S.%g'))", "r.tpep_pickup_datetime")
    .replace("md5(strftime(r.tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S.%g'))", "r.tpep_dropoff_datetime")
    + """
SELECT date_trunc('hour', f.pickup_datetime_id) AS hour_start, z.Borough AS borough, z.Zone AS zone,
       count(*) AS trips, CAST(sum(CAST(f.total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_amount
FROM fct_trips f
JOIN taxi_zones z ON z.LocationID = f.pulocationid
GROUP BY 1, 2, 3
"""
)

AVERAGE_TRIP_DURATION_PER_HOUR_SQL = (
    _BASE
    + """
SELECT p.hour,
       CAST(sum(date_diff('minute', p.datetime, d.datetime)) AS DOUBLE) / count(*) AS avg_trip_duration
FROM fct_trips f
JOIN dim_pickup_date p ON p.datetime_id = f.pickup_datetime_id
JOIN dim_dropoff_date d ON d.datetime_id = f.dropoff_datetime_id
GROUP BY p.hour
"""
)

FACT_TRIP_DURATIONS_SQL = (
    _BASE
    + """
SELECT f.pickup_datetime_id, f.dropoff_datetime_id, p.datetime AS pickup_datetime,
       d.datetime AS dropoff_datetime, p.hour AS pickup_hour,
       date_diff('minute', p.datetime, d.datetime) AS duration_minutes,
       f.total_amount, f.load_timestamp
FROM fct_trips f
JOIN dim_pickup_date p ON p.datetime_id = f.pickup_datetime_id
JOIN dim_dropoff_date d ON d.datetime_id = f.dropoff_datetime_id
"""
)

ZONE_TRAVEL_TIMES_SQL = (
    _BASE
    + """
SELECT pu.Borough AS pickup_borough, pu.Zone AS pickup_zone, dz.Borough AS dropoff_borough,
       dz.Zone AS dropoff_zone, count(*) AS trips,
       quantile_cont(date_diff('minute', p.datetime, d.datetime), 0.5) AS median_minutes,
       list_sort(list(date_diff('minute', p.datetime, d.datetime)))[(count(*) * 9 + 9) // 10] AS p90_minutes
FROM fct_trips f
JOIN dim_pickup_date p ON p.datetime_id = f.pickup_datetime_id
JOIN dim_dropoff_date d ON d.datetime_id = f.dropoff_datetime_id
JOIN taxi_zones pu ON pu.LocationID = f.pulocationid
JOIN taxi_zones dz ON dz.LocationID = f.dolocationid
GROUP BY 1, 2, 3, 4
"""
)

# The same fact, but each file counts by its last load instead of its first.
RELOADED_FACT_SQL = FCT_TRIPS_SQL.replace(
    "PARTITION BY source_file ORDER BY load_timestamp, load_id",
    "PARTITION BY source_file ORDER BY load_timestamp DESC, load_id DESC",
)

FACT_TRIPS_LABELED_SQL = (
    _BASE
    + """
SELECT f.*, p.name AS payment_method, pu.Borough AS pickup_borough, pu.Zone AS pickup_zone,
       dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone
FROM fct_trips f
JOIN payment_types p ON p.id = f.payment_type
JOIN taxi_zones pu ON pu.LocationID = f.pulocationid
JOIN taxi_zones dz ON dz.LocationID = f.dolocationid
"""
)

REDELIVERED_TRIPS_SQL = (
    _BASE
    + """
SELECT vendorid, pickup_datetime_id, dropoff_datetime_id, pulocationid, dolocationid, payment_type,
       ratecodeid, passenger_count, trip_distance, store_and_fwd_flag, fare_amount, extra, mta_tax,
       improvement_surcharge, tip_amount, tolls_amount, congestion_surcharge, airport_fee,
       total_amount, count(*) AS loads, min(load_timestamp) AS first_load,
       max(load_timestamp) AS last_load
FROM fct_trips
GROUP BY ALL
HAVING count(*) >= 2
"""
)

# Per-row failure flags of the cleaning rules, shared by the two rejection queries.
_RULE_FLAGS = """,
flags AS (
    SELECT r.*,
        NOT coalesce(r.fare_amount >= 0 AND r.extra >= 0 AND r.mta_tax >= 0
                     AND r.improvement_surcharge >= 0 AND r.tip_amount >= 0 AND r.tolls_amount >= 0
                     AND r.total_amount >= 0 AND r.congestion_surcharge >= 0 AND r.airport_fee >= 0,
                     false) AS f_amounts,
        coalesce(upper(p.name) = 'CASH', false) AND NOT coalesce(r.tip_amount = 0, false) AS f_cash_tip,
        NOT coalesce(r.trip_distance > 0, false) AS f_distance,
        r.dolocationid IS NULL OR r.dolocationid NOT IN (SELECT LocationID FROM taxi_zones) AS f_dropoff_zone,
        p.id IS NULL AS f_payment,
        r.pulocationid IS NULL OR r.pulocationid NOT IN (SELECT LocationID FROM taxi_zones) AS f_pickup_zone,
        r.ratecodeid IS NULL OR r.ratecodeid NOT IN (SELECT id FROM rate_codes) AS f_rate,
        NOT coalesce(r.tpep_pickup_datetime < r.tpep_dropoff_datetime, false) AS f_time_order
    FROM raw_trips r LEFT JOIN payment_types p ON p.id = r.payment_type
)
"""

TRIP_REJECTION_COUNTS_SQL = (
    _BASE
    + _RULE_FLAGS
    + """
SELECT rule, rejected FROM (
    SELECT 'amounts' AS rule, count(*) FILTER (WHERE f_amounts) AS rejected FROM flags
    UNION ALL SELECT 'cash_tip', count(*) FILTER (WHERE f_cash_tip) FROM flags
    UNION ALL SELECT 'distance', count(*) FILTER (WHERE f_distance) FROM flags
    UNION ALL SELECT 'dropoff_zone', count(*) FILTER (WHERE f_dropoff_zone) FROM flags
    UNION ALL SELECT 'payment', count(*) FILTER (WHERE f_payment) FROM flags
    UNION ALL SELECT 'pickup_zone', count(*) FILTER (WHERE f_pickup_zone) FROM flags
    UNION ALL SELECT 'rate', count(*) FILTER (WHERE f_rate) FROM flags
    UNION ALL SELECT 'time_order', count(*) FILTER (WHERE f_time_order) FROM flags
    UNION ALL SELECT 'duplicate',
        (SELECT count(*) FROM flags WHERE NOT (f_amounts OR f_cash_tip OR f_distance OR f_dropoff_zone
                                               OR f_payment OR f_pickup_zone OR f_rate OR f_time_order))
        - (SELECT count(*) FROM fct_trips)
)
"""
)

REJECTED_TRIP_ROWS_SQL = (
    _BASE
    + _RULE_FLAGS
    + """
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       pulocationid, dolocationid, ratecodeid, store_and_fwd_flag, payment_type, fare_amount, extra,
       mta_tax, improvement_surcharge, tip_amount, tolls_amount, total_amount, congestion_surcharge,
       airport_fee, load_timestamp,
       list_filter([CASE WHEN f_amounts THEN 'amounts' END, CASE WHEN f_cash_tip THEN 'cash_tip' END,
                    CASE WHEN f_distance THEN 'distance' END, CASE WHEN f_dropoff_zone THEN 'dropoff_zone' END,
                    CASE WHEN f_payment THEN 'payment' END, CASE WHEN f_pickup_zone THEN 'pickup_zone' END,
                    CASE WHEN f_rate THEN 'rate' END, CASE WHEN f_time_order THEN 'time_order' END],
                   lambda x: x IS NOT NULL) AS failed_rules
FROM flags
WHERE f_amounts OR f_cash_tip OR f_distance OR f_dropoff_zone OR f_payment OR f_pickup_zone
   OR f_rate OR f_time_order
"""
)

CHECK_RAW_VENDORID_NOT_NULL_SQL = _BASE + "SELECT * FROM raw_trips WHERE vendorid IS NULL"


def _orphans(col: str, parent: str, key: str) -> str:
    return (
        _BASE
        + f"SELECT * FROM raw_trips WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {parent})"
    )


CHECK_RAW_RATECODEID_RELATIONSHIP_SQL = _orphans("ratecodeid", "rate_codes", "id")
CHECK_RAW_PAYMENT_TYPE_RELATIONSHIP_SQL = _orphans("payment_type", "payment_types", "id")
CHECK_RAW_PULOCATIONID_RELATIONSHIP_SQL = _orphans("pulocationid", "taxi_zones", "LocationID")
CHECK_RAW_DOLOCATIONID_RELATIONSHIP_SQL = _orphans("dolocationid", "taxi_zones", "LocationID")


def _accepted(table: str, col: str, values: list[str]) -> str:
    listed = ", ".join("'" + v.replace("'", "''") + "'" for v in values)
    return (
        f"SELECT {col} AS value_field, count(*) AS n_records FROM {table} "
        f"WHERE {col} IS NOT NULL AND {col} NOT IN ({listed}) GROUP BY {col}"
    )


def _unique(table: str, col: str) -> str:
    return (
        f"SELECT {col} AS unique_field, count(*) AS n_records FROM {table} "
        f"WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"
    )


CHECK_RAW_FLAG_ACCEPTED_VALUES_SQL = _BASE + _accepted("raw_trips", "store_and_fwd_flag", ["Y", "N"])
CHECK_RAW_PICKUP_BEFORE_DROPOFF_SQL = (
    _BASE + "SELECT * FROM raw_trips WHERE tpep_pickup_datetime >= tpep_dropoff_datetime"
)
_CASH_ID = "(SELECT id FROM payment_types WHERE upper(name) = 'CASH')"
CHECK_RAW_CASH_TIPS_SQL = (
    _BASE + f"SELECT * FROM raw_trips WHERE payment_type = {_CASH_ID} AND tip_amount > 0"
)
CHECK_FCT_VENDORID_NOT_NULL_SQL = _BASE + "SELECT * FROM fct_trips WHERE vendorid IS NULL"
CHECK_FCT_FLAG_ACCEPTED_VALUES_SQL = _BASE + _accepted("fct_trips", "store_and_fwd_flag", ["Y", "N"])
CHECK_FCT_PASSENGER_COUNT_LIMIT_SQL = _BASE + "SELECT * FROM fct_trips WHERE passenger_count > 10"
CHECK_FCT_CASH_TIPS_SQL = (
    _BASE + f"SELECT * FROM fct_trips WHERE payment_type = {_CASH_ID} AND tip_amount > 0"
)
CHECK_DIM_PICKUP_DATE_DATETIME_ID_UNIQUE_SQL = _BASE + _unique("dim_pickup_date", "datetime_id")
CHECK_DIM_PICKUP_DATE_DATETIME_ID_NOT_NULL_SQL = (
    _BASE + "SELECT * FROM dim_pickup_date WHERE datetime_id IS NULL"
)
CHECK_DIM_DROPOFF_DATE_DATETIME_ID_UNIQUE_SQL = _BASE + _unique("dim_dropoff_date", "datetime_id")
CHECK_DIM_DROPOFF_DATE_DATETIME_ID_NOT_NULL_SQL = (
    _BASE + "SELECT * FROM dim_dropoff_date WHERE datetime_id IS NULL"
)

_ZONES = "(" + DIM_TAXI_ZONE_SQL + ")"
CHECK_DIM_TAXI_ZONE_LOCATION_ID_UNIQUE_SQL = _unique(_ZONES, "location_id")
CHECK_DIM_TAXI_ZONE_LOCATION_ID_NOT_NULL_SQL = f"SELECT * FROM {_ZONES} WHERE location_id IS NULL"
CHECK_DIM_TAXI_ZONE_BOROUGH_NOT_NULL_SQL = f"SELECT * FROM {_ZONES} WHERE borough IS NULL"
CHECK_DIM_TAXI_ZONE_ZONE_NOT_NULL_SQL = f"SELECT * FROM {_ZONES} WHERE zone IS NULL"
CHECK_DIM_RATE_CODE_ID_UNIQUE_SQL = _unique("rate_codes", "id")
CHECK_DIM_RATE_CODE_ID_NOT_NULL_SQL = "SELECT id, name FROM rate_codes WHERE id IS NULL"
CHECK_DIM_RATE_CODE_NAME_NOT_NULL_SQL = "SELECT id, name FROM rate_codes WHERE name IS NULL"
CHECK_DIM_RATE_CODE_NAME_ACCEPTED_VALUES_SQL = _accepted(
    "rate_codes",
    "name",
    ["Standard rate", "JFK", "Newark", "Nassau or Westchester", "Negotiated fare", "Group ride"],
)
CHECK_DIM_PAYMENT_TYPE_ID_UNIQUE_SQL = _unique("payment_types", "id")
CHECK_DIM_PAYMENT_TYPE_ID_NOT_NULL_SQL = "SELECT id, name FROM payment_types WHERE id IS NULL"
CHECK_DIM_PAYMENT_TYPE_NAME_NOT_NULL_SQL = "SELECT id, name FROM payment_types WHERE name IS NULL"
CHECK_DIM_PAYMENT_TYPE_NAME_ACCEPTED_VALUES_SQL = _accepted(
    "payment_types", "name", ["Credit card", "Cash", "No charge", "Dispute", "Unknown", "Voided trip"]
)


QUALITY_SUMMARY_SQL = (
    _BASE
    + """
SELECT table_name, column_name, check_name, failures, failures = 0 AS passed FROM (
  SELECT 'raw_trips' AS table_name, 'vendorid' AS column_name, 'not_null' AS check_name,
         (SELECT count(*) FROM raw_trips WHERE vendorid IS NULL) AS failures
  UNION ALL SELECT 'raw_trips', 'ratecodeid', 'relationships',
         (SELECT count(*) FROM raw_trips WHERE ratecodeid IS NOT NULL AND ratecodeid NOT IN (SELECT id FROM rate_codes))
  UNION ALL SELECT 'raw_trips', 'payment_type', 'relationships',
         (SELECT count(*) FROM raw_trips WHERE payment_type IS NOT NULL AND payment_type NOT IN (SELECT id FROM payment_types))
  UNION ALL SELECT 'raw_trips', 'pulocationid', 'relationships',
         (SELECT count(*) FROM raw_trips WHERE pulocationid IS NOT NULL AND pulocationid NOT IN (SELECT LocationID FROM taxi_zones))
  UNION ALL SELECT 'raw_trips', 'dolocationid', 'relationships',
         (SELECT count(*) FROM raw_trips WHERE dolocationid IS NOT NULL AND dolocationid NOT IN (SELECT LocationID FROM taxi_zones))
  UNION ALL SELECT 'raw_trips', 'store_and_fwd_flag', 'accepted_values',
         (SELECT count(DISTINCT store_and_fwd_flag) FROM raw_trips WHERE store_and_fwd_flag NOT IN ('Y', 'N'))
  UNION ALL SELECT 'raw_trips', 'tpep_pickup_datetime', 'pickup_before_dropoff',
         (SELECT count(*) FROM raw_trips WHERE tpep_pickup_datetime >= tpep_dropoff_datetime)
  UNION ALL SELECT 'dim_dropoff_date', 'datetime_id', 'unique',
         (SELECT count(*) FROM (SELECT datetime_id FROM dim_dropoff_date WHERE datetime_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_dropoff_date', 'datetime_id', 'not_null',
         (SELECT count(*) FROM dim_dropoff_date WHERE datetime_id IS NULL)
  UNION ALL SELECT 'dim_pickup_date', 'datetime_id', 'unique',
         (SELECT count(*) FROM (SELECT datetime_id FROM dim_pickup_date WHERE datetime_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_pickup_date', 'datetime_id', 'not_null',
         (SELECT count(*) FROM dim_pickup_date WHERE datetime_id IS NULL)
  UNION ALL SELECT 'dim_taxi_zone', 'location_id', 'unique',
         (SELECT count(*) FROM (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_taxi_zone', 'location_id', 'not_null', (SELECT count(*) FROM taxi_zones WHERE LocationID IS NULL)
  UNION ALL SELECT 'dim_taxi_zone', 'borough', 'not_null', (SELECT count(*) FROM taxi_zones WHERE Borough IS NULL)
  UNION ALL SELECT 'dim_taxi_zone', 'zone', 'not_null', (SELECT count(*) FROM taxi_zones WHERE Zone IS NULL)
  UNION ALL SELECT 'dim_rate_code', 'id', 'unique',
         (SELECT count(*) FROM (SELECT id FROM rate_codes WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_rate_code', 'id', 'not_null', (SELECT count(*) FROM rate_codes WHERE id IS NULL)
  UNION ALL SELECT 'dim_rate_code', 'name', 'not_null', (SELECT count(*) FROM rate_codes WHERE name IS NULL)
  UNION ALL SELECT 'dim_rate_code', 'name', 'accepted_values',
         (SELECT count(DISTINCT name) FROM rate_codes WHERE name NOT IN
             ('Standard rate', 'JFK', 'Newark', 'Nassau or Westchester', 'Negotiated fare', 'Group ride'))
  UNION ALL SELECT 'dim_payment_type', 'id', 'unique',
         (SELECT count(*) FROM (SELECT id FROM payment_types WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_payment_type', 'id', 'not_null', (SELECT count(*) FROM payment_types WHERE id IS NULL)
  UNION ALL SELECT 'dim_payment_type', 'name', 'not_null', (SELECT count(*) FROM payment_types WHERE name IS NULL)
  UNION ALL SELECT 'dim_payment_type', 'name', 'accepted_values',
         (SELECT count(DISTINCT name) FROM payment_types WHERE name NOT IN
             ('Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip'))
  UNION ALL SELECT 'fct_trips', 'vendorid', 'not_null', (SELECT count(*) FROM fct_trips WHERE vendorid IS NULL)
  UNION ALL SELECT 'fct_trips', 'store_and_fwd_flag', 'accepted_values',
         (SELECT count(DISTINCT store_and_fwd_flag) FROM fct_trips WHERE store_and_fwd_flag NOT IN ('Y', 'N'))
  UNION ALL SELECT 'fct_trips', 'passenger_count', 'passenger_count_limit',
         (SELECT count(*) FROM fct_trips WHERE passenger_count > 10)
  UNION ALL SELECT 'fct_trips', 'tip_amount', 'tip_not_for_cash_payment',
         (SELECT count(*) FROM fct_trips WHERE payment_type = (SELECT id FROM payment_types WHERE upper(name) = 'CASH') AND tip_amount > 0)
)
"""
)
