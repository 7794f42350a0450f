"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant computes one job's result straight from the landed tables,
registered as views under their own names (``trip_records``,
``trip_records_legacy``, ``zone_snapshots``, ``load_log``).  The tests run
both and compare.  Means are rounded with integer arithmetic so ties round
half away from zero exactly as the jobs do.
"""

from __future__ import annotations


def _code_case(column: str, mapping: dict[int, str], default: str) -> str:
    whens = " ".join(f"WHEN {k} THEN '{v}'" for k, v in mapping.items())
    return f"CASE {column} {whens} ELSE '{default}' END"


# Landed rows of both file layouts in the raw schema.
LANDED_CTE = """
landed AS (
  SELECT CAST(VendorID AS INTEGER) AS VendorID, CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
         CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime, CAST(passenger_count AS BIGINT) AS passenger_count,
         CAST(trip_distance AS DOUBLE) AS trip_distance, CAST(RatecodeID AS BIGINT) AS RatecodeID,
         CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag, CAST(PULocationID AS INTEGER) AS PULocationID,
         CAST(DOLocationID AS INTEGER) AS DOLocationID, CAST(payment_type AS BIGINT) AS payment_type,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, CAST(Airport_fee AS DOUBLE) AS airport_fee, CAST(cbd_congestion_fee AS DOUBLE) AS cbd_congestion_fee,
         CAST(landing_month AS VARCHAR) AS landing_month
  FROM trip_records
  UNION ALL
  SELECT CAST(VendorID AS INTEGER), CAST(tpep_pickup_datetime AS TIMESTAMP), CAST(tpep_dropoff_datetime AS TIMESTAMP),
         CAST(passenger_count AS BIGINT), CAST(trip_distance AS DOUBLE), CAST(RatecodeID AS BIGINT),
         CAST(store_and_fwd_flag AS VARCHAR), CAST(PULocationID AS INTEGER), CAST(DOLocationID AS INTEGER),
         CAST(payment_type AS BIGINT), fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, CAST(airport_fee AS DOUBLE), CAST(NULL AS DOUBLE), CAST(landing_month AS VARCHAR)
  FROM trip_records_legacy
)"""

_VENDOR = _code_case("VendorID", {1: "Creative Mobile Technologies, LLC", 2: "Curb Mobility, LLC",
                                  3: "Myle Technologies Inc ", 7: "Helix"}, "Unknown")
_RATE = _code_case("RatecodeID", {1: "Standard rate", 2: "JFK", 3: "Newark", 4: "Nassau or Westchester",
                                  5: "Negotiated fare", 6: "Group ride"}, "Unknown")
_PAYMENT = _code_case("payment_type", {0: "Flex Fare trip", 1: "Credit card ", 2: "Cash ", 3: "No Charge",
                                       4: "Dispute", 5: "Unknown", 6: "Voided trip"}, "NULL")


def cleansed_cte(start: str, end: str, name: str = "cleansed",
                 processed: str = "2026-01-10 00:00:00+00") -> str:
    """Cleansed rows with pickups in ``[start, end)``, stamped with load time ``processed``."""
    return f"""
{name} AS (
  SELECT {_VENDOR} AS vendor, tpep_pickup_datetime, tpep_dropoff_datetime,
         date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_duration_mins,
         passenger_count, trip_distance, {_RATE} AS rate_type, store_and_fwd_flag,
         PULocationID AS pu_location_id, DOLocationID AS do_location_id, {_PAYMENT} AS payment_type,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, airport_fee, cbd_congestion_fee,
         TIMESTAMPTZ '{processed}' AS processed_timestamp
  FROM landed
  WHERE tpep_pickup_datetime >= TIMESTAMP '{start}' AND tpep_pickup_datetime < TIMESTAMP '{end}'
)"""


def snapshot_zones_cte(snapshot_date: str, name: str = "zones") -> str:
    return f"""
{name} AS (
  SELECT CAST(trim(LocationID) AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone
  FROM zone_snapshots WHERE snapshot_date = DATE '{snapshot_date}'
)"""


def enriched_cte(source: str = "cleansed", zones: str = "zones", name: str = "enriched") -> str:
    return f"""
{name} AS (
  SELECT c.* EXCLUDE (pu_location_id, do_location_id), p.zone AS pu_zone, p.borough AS pu_borough,
         d.zone AS do_zone, d.borough AS do_borough
  FROM {source} c
  LEFT JOIN {zones} p ON c.pu_location_id = p.location_id
  LEFT JOIN {zones} d ON c.do_location_id = d.location_id
)"""


def rounded_mean_sql(column: str, places: int, money: bool = True) -> str:
    """Mean of non-NULL values rounded half away from zero, via integer arithmetic."""
    scale = 10 ** places
    if money:
        s = f"sum(CAST(round({column} * 100) AS HUGEINT)) * {scale}"
        n = f"(count({column}) * 100)"
    else:
        s = f"sum(CAST({column} AS HUGEINT)) * {scale}"
        n = f"count({column})"
    return (f"CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DOUBLE) / {scale}")


def money_sum_sql(column: str) -> str:
    return f"CAST(sum(CAST(round({column} * 100) AS HUGEINT)) AS DOUBLE) / 100"


def pct_sql(part: str, whole: str) -> str:
    """100 * part / whole rounded half away from zero to 2 places (integers)."""
    s = f"(CAST({part} AS HUGEINT) * 10000)"
    return f"CAST(sign({s}) * ((2 * abs({s}) + {whole}) // (2 * {whole})) AS DOUBLE) / 100"


BACKFILL_WITH = ("WITH " + LANDED_CTE + "," + cleansed_cte("2025-06-01 00:00:00", "2025-12-01 00:00:00")
                 + "," + snapshot_zones_cte("2025-11-01") + "," + enriched_cte())

DAILY_MEASURES = f"""
  count(*) AS total_trips,
  {rounded_mean_sql('passenger_count', 1, money=False)} AS avg_passenger_per_trip,
  {rounded_mean_sql('trip_distance', 2)} AS avg_distance_by_trip,
  {rounded_mean_sql('fare_amount', 2)} AS avg_fare_per_trip,
  max(fare_amount) AS max_fare, min(fare_amount) AS min_fare,
  {money_sum_sql('total_amount')} AS total_revenue"""

BACKFILL_DAILY_SUMMARY_SQL = BACKFILL_WITH + f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, {DAILY_MEASURES}
FROM enriched GROUP BY 1"""

DAILY_SUMMARY_AFTER_SQL = BACKFILL_WITH + f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, {DAILY_MEASURES}
FROM enriched WHERE tpep_pickup_datetime > TIMESTAMP '2025-10-01 00:00:00' GROUP BY 1"""

DAILY_SUMMARY_BY_VENDOR_SQL = BACKFILL_WITH + f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, vendor, {DAILY_MEASURES}
FROM enriched GROUP BY 1, 2"""

REVENUE_BY_VENDOR_SQL = BACKFILL_WITH + f"""
SELECT vendor, {money_sum_sql('total_amount')} AS total_revenue FROM enriched GROUP BY vendor ORDER BY 2, 1"""

MONTHLY_KPIS_SQL = BACKFILL_WITH + f"""
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS year_month, count(*) AS trips,
       {rounded_mean_sql('fare_amount', 2)} AS avg_fare, {money_sum_sql('total_amount')} AS total_revenue,
       {rounded_mean_sql('trip_distance', 2)} AS avg_distance
FROM enriched GROUP BY 1"""

DAILY_SERIES_OCTOBER_SQL = BACKFILL_WITH + f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS total_trips,
       {money_sum_sql('total_amount')} AS total_revenue
FROM enriched WHERE strftime(tpep_pickup_datetime, '%Y-%m') = '2025-10' GROUP BY 1 ORDER BY 1"""

VENDOR_MIX_SQL = BACKFILL_WITH + f"""
SELECT vendor, count(*) AS trips, {rounded_mean_sql('fare_amount', 2)} AS avg_fare
FROM enriched GROUP BY vendor ORDER BY trips DESC, vendor"""

PAYMENT_SHARE_SQL = BACKFILL_WITH + f"""
SELECT payment_type, trips, {pct_sql('trips', 'total')} AS share_pct
FROM (SELECT payment_type, count(*) AS trips, sum(count(*)) OVER () AS total FROM enriched GROUP BY 1)"""

VENDOR_MONTHLY_SHARE_SQL = BACKFILL_WITH + f"""
SELECT year_month, vendor, trips, {pct_sql('trips', 'total')} AS share_pct
FROM (SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS year_month, vendor, count(*) AS trips,
             sum(count(*)) OVER (PARTITION BY strftime(tpep_pickup_datetime, '%Y-%m')) AS total
      FROM enriched GROUP BY 1, 2)"""

SURCHARGE_REVENUE_MONTHLY_SQL = BACKFILL_WITH + f"""
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS year_month, {money_sum_sql('congestion_surcharge')} AS congestion,
       {money_sum_sql('airport_fee')} AS airport, {money_sum_sql('cbd_congestion_fee')} AS cbd,
       {money_sum_sql('tolls_amount')} AS tolls
FROM enriched GROUP BY 1"""

MONTH_OVER_MONTH_CHANGE_SQL = BACKFILL_WITH + f""",
kpis AS (SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS year_month, count(*) AS trips,
                {money_sum_sql('total_amount')} AS total_revenue FROM enriched GROUP BY 1)
SELECT k.year_month, k.trips, k.total_revenue, p.trips AS prev_trips,
       CASE WHEN p.trips IS NULL THEN NULL ELSE {pct_sql('(k.trips - p.trips)', 'p.trips')} END AS trips_change_pct
FROM kpis k LEFT JOIN kpis p
  ON p.year_month = strftime(CAST(k.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""

ZONE_PAIR_FLOWS_SQL = BACKFILL_WITH + f"""
SELECT pu_location_id, do_location_id, count(*) AS trips, CAST(sum(trip_duration_mins) AS BIGINT) AS total_minutes,
       {money_sum_sql('total_amount')} AS total_revenue
FROM cleansed GROUP BY 1, 2"""

BOROUGH_DAILY_SUMMARY_SQL = BACKFILL_WITH + f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, pu_borough, count(*) AS trips,
       {money_sum_sql('total_amount')} AS total_revenue
FROM enriched GROUP BY 1, 2"""

HOURLY_DEMAND_PROFILE_SQL = BACKFILL_WITH + f"""
SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS weekday, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       count(*) AS trips, {rounded_mean_sql('fare_amount', 2)} AS avg_fare
FROM enriched GROUP BY 1, 2"""

TOP_PICKUP_ZONES_MONTHLY_SQL = BACKFILL_WITH + """
SELECT year_month, CAST(rank AS INTEGER) AS rank, pu_location_id, trips FROM (
  SELECT year_month, pu_location_id, trips,
         row_number() OVER (PARTITION BY year_month ORDER BY trips DESC, pu_location_id) AS rank
  FROM (SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS year_month, pu_location_id, count(*) AS trips
        FROM cleansed WHERE pu_location_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10"""

TIP_RATE_BY_PAYMENT_SQL = BACKFILL_WITH + """
SELECT payment_type, count(*) AS trips, count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       CASE WHEN f = 0 OR f IS NULL THEN NULL
            ELSE CAST(sign(t * 10000) * ((2 * abs(t * 10000) + f) // (2 * f)) AS DOUBLE) / 10000 END AS tip_rate
FROM (SELECT *, sum(CASE WHEN fare_amount > 0 THEN CAST(round(tip_amount * 100) AS HUGEINT) END)
                    OVER (PARTITION BY payment_type) AS t,
                sum(CASE WHEN fare_amount > 0 THEN CAST(round(fare_amount * 100) AS HUGEINT) END)
                    OVER (PARTITION BY payment_type) AS f
      FROM enriched)
GROUP BY payment_type, t, f"""

AIRPORT_TRIP_SUMMARY_SQL = BACKFILL_WITH + f"""
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS year_month, count(*) FILTER (WHERE airport_fee > 0) AS fee_trips,
       count(*) FILTER (WHERE rate_type = 'JFK') AS jfk_trips, count(*) FILTER (WHERE rate_type = 'Newark') AS newark_trips,
       {money_sum_sql('airport_fee')} AS fee_total
FROM enriched GROUP BY 1"""

TRIP_DURATION_HISTOGRAM_SQL = BACKFILL_WITH + """
SELECT CAST(CASE WHEN trip_duration_mins < 0 THEN -1 WHEN trip_duration_mins < 120 THEN (trip_duration_mins // 5) * 5
                 WHEN trip_duration_mins < 1440 THEN 120 ELSE 1440 END AS INTEGER) AS bucket_start,
       count(*) AS trips
FROM cleansed GROUP BY 1"""

_GAP_CENTS = ("CAST(round(coalesce(total_amount, 0) * 100) AS HUGEINT) - ("
              + " + ".join(f"CAST(round(coalesce({c}, 0) * 100) AS HUGEINT)" for c in
                           ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                            "congestion_surcharge", "airport_fee", "cbd_congestion_fee"]) + ")")

FARE_COMPONENT_MISMATCH_SQL = BACKFILL_WITH + f"""
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS year_month, vendor, count(*) AS trips,
       count(*) FILTER (WHERE ({_GAP_CENTS}) <> 0) AS mismatched,
       coalesce(CAST(max(abs({_GAP_CENTS})) AS DOUBLE) / 100, 0) AS max_abs_gap
FROM enriched GROUP BY 1, 2"""

BOROUGH_VENDOR_PIVOT_SQL = BACKFILL_WITH + """
SELECT pu_borough,
       count(*) FILTER (WHERE vendor = 'Creative Mobile Technologies, LLC') AS creative,
       count(*) FILTER (WHERE vendor = 'Curb Mobility, LLC') AS curb,
       count(*) FILTER (WHERE vendor = 'Myle Technologies Inc ') AS myle,
       count(*) FILTER (WHERE vendor = 'Helix') AS helix,
       count(*) FILTER (WHERE vendor = 'Unknown') AS unknown
FROM enriched GROUP BY 1"""

SPEED_OUTLIERS_SQL = BACKFILL_WITH + """
SELECT vendor, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, pu_location_id, do_location_id,
       CAST(((2 * cents * 360 + secs) // (2 * secs)) AS DOUBLE) / 10 AS mph
FROM (SELECT *, CAST(round(trip_distance * 100) AS HUGEINT) AS cents,
             CAST(date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS HUGEINT) AS secs FROM cleansed)
WHERE secs > 0 AND cents * 36 > secs * 100"""

MONTHLY_COUNTS_FROM_DAILY_SQL = BACKFILL_WITH + """
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS year_month, count(*) AS total_records
FROM enriched GROUP BY 1 ORDER BY 1"""

ROLLING_7DAY_REVENUE_SQL = BACKFILL_WITH + f""",
daily AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS total_trips,
                 sum(CAST(round(total_amount * 100) AS HUGEINT)) AS cents FROM enriched GROUP BY 1)
SELECT d.pickup_date, CAST(sum(w.total_trips) AS BIGINT) AS trips_7d, CAST(sum(w.cents) AS DOUBLE) / 100 AS revenue_7d
FROM daily d JOIN daily w ON w.pickup_date BETWEEN d.pickup_date - 6 AND d.pickup_date
GROUP BY d.pickup_date"""

ZONE_REVENUE_RANK_SQL = BACKFILL_WITH + """
SELECT pu_borough, pu_zone, CAST(cents AS DOUBLE) / 100 AS revenue,
       CAST(rank() OVER (PARTITION BY pu_borough ORDER BY cents DESC) AS INTEGER) AS rank_in_borough
FROM (SELECT pu_borough, pu_zone, sum(CAST(round(total_amount * 100) AS HUGEINT)) AS cents
      FROM enriched WHERE pu_zone IS NOT NULL GROUP BY 1, 2)"""

BOROUGH_PAYMENT_ROLLUP_SQL = BACKFILL_WITH + f"""
SELECT CASE grouping(pu_borough, payment_type) WHEN 0 THEN 'borough_payment' WHEN 1 THEN 'borough' ELSE 'all' END AS level,
       pu_borough, payment_type, count(*) AS trips, {money_sum_sql('total_amount')} AS total_revenue
FROM enriched GROUP BY ROLLUP (pu_borough, payment_type)"""

FARE_QUANTILES_EXACT_DAILY_SQL = BACKFILL_WITH + """
SELECT pickup_date, max(n) AS fares,
       min(fare_amount) FILTER (WHERE rn * 2 >= n) AS p50_fare,
       min(fare_amount) FILTER (WHERE rn * 10 >= n * 9) AS p90_fare
FROM (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, fare_amount,
             row_number() OVER (PARTITION BY CAST(tpep_pickup_datetime AS DATE) ORDER BY fare_amount) AS rn,
             count(*) OVER (PARTITION BY CAST(tpep_pickup_datetime AS DATE)) AS n
      FROM enriched WHERE fare_amount IS NOT NULL)
GROUP BY pickup_date"""

LANDED_WITH = "WITH " + LANDED_CTE

MONTHLY_COUNTS_SQL = LANDED_WITH + """
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS year_month, count(*) AS total_records
FROM landed GROUP BY 1 ORDER BY 1 NULLS FIRST"""

LATE_LANDED_TRIPS_SQL = LANDED_WITH + """
SELECT landing_month, strftime(tpep_pickup_datetime, '%Y-%m') AS year_month, count(*) AS trips
FROM landed WHERE strftime(tpep_pickup_datetime, '%Y-%m') < landing_month GROUP BY 1, 2"""

DEDUP_TRIPS_SQL = LANDED_WITH + "\nSELECT DISTINCT * FROM landed"

DUPLICATE_TRIP_REPORT_SQL = LANDED_WITH + """
SELECT landing_month, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE c > 1) AS repeated_records, CAST(sum(c) - count(*) AS BIGINT) AS extra_copies,
       max(c) AS max_copies
FROM (SELECT landing_month, c FROM (SELECT *, count(*) AS c FROM landed GROUP BY ALL)) GROUP BY 1"""

TRIP_QUALITY_PROFILE_SQL = LANDED_WITH + f""",
flagged AS (
  SELECT *, CAST(landing_month || '-01' AS TIMESTAMP) AS m0 FROM landed
)
SELECT landing_month, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM landed) d WHERE d.landing_month = f.landing_month) AS extra_copies,
       count(*) FILTER (WHERE NOT (tpep_pickup_datetime >= m0 AND tpep_pickup_datetime < m0 + INTERVAL 1 MONTH)) AS outside_month,
       count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS negative_duration,
       count(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
       count(*) FILTER (WHERE passenger_count IS NULL) AS no_passenger_count,
       count(*) FILTER (WHERE abs({_GAP_CENTS}) > 0) AS total_mismatch
FROM flagged f GROUP BY landing_month"""

READ_LISTED_MONTHS_SQL = LANDED_WITH + """
SELECT * FROM landed WHERE landing_month IN ('2025-06', '2025-07', '2025-08')"""

NEW_MONTHS_SCAN_SQL = LANDED_WITH + """
SELECT * FROM landed WHERE landing_month NOT IN (
  SELECT landing_month FROM load_log WHERE layer = 'bronze' AND status = 'succeeded')"""

PENDING_LOADS_SQL = """
WITH months AS (SELECT DISTINCT landing_month FROM trip_records UNION SELECT DISTINCT landing_month FROM trip_records_legacy),
layers AS (SELECT unnest(['landing', 'bronze', 'silver_cleansed', 'silver_enriched', 'gold', 'export']) AS layer),
log AS (SELECT DISTINCT * FROM load_log),
per_pair AS (
  SELECT landing_month, layer, bool_or(status = 'succeeded') AS ok,
         arg_max(status, (started_at, run_id)) AS last_status
  FROM log GROUP BY 1, 2)
SELECT m.landing_month, l.layer, p.last_status
FROM months m CROSS JOIN layers l
LEFT JOIN per_pair p ON p.landing_month = m.landing_month AND p.layer = l.layer
WHERE p.ok IS NULL OR NOT p.ok"""

LOAD_SCHEDULE_CHECK_SQL = """
WITH runs AS (
  SELECT DISTINCT run_id, landing_month, layer, CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS run_date FROM load_log),
due AS (SELECT *, CAST(date_trunc('month', run_date) - INTERVAL 2 MONTH AS DATE) AS due_month_start FROM runs)
SELECT run_id, landing_month, layer, run_date, strftime(due_month_start, '%Y-%m') AS due_month, due_month_start,
       CASE WHEN regexp_full_match(landing_month, '[0-9]{4}-(0[1-9]|1[0-2])')
            THEN date_diff('month', CAST(landing_month || '-01' AS DATE), due_month_start) END AS months_behind
FROM due"""

ZONE_SNAPSHOT_VALIDATION_SQL = """
WITH k AS (
  SELECT snapshot_date, LocationID IS NULL OR trim(LocationID) = '' AS blank,
         CASE WHEN regexp_matches(trim(LocationID), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(LocationID) AS INTEGER) END AS id
  FROM zone_snapshots),
per AS (
  SELECT snapshot_date, count(*) AS rows, count(*) FILTER (WHERE blank) AS blank_keys,
         count(*) FILTER (WHERE NOT blank AND id IS NULL) AS bad_keys
  FROM k GROUP BY 1),
rep AS (
  SELECT snapshot_date, count(*) AS repeated_keys
  FROM (SELECT snapshot_date, id FROM k WHERE id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1)
SELECT per.snapshot_date, per.rows, per.blank_keys, per.bad_keys, coalesce(rep.repeated_keys, 0) AS repeated_keys,
       per.blank_keys = 0 AND per.bad_keys = 0 AND coalesce(rep.repeated_keys, 0) = 0 AS valid
FROM per LEFT JOIN rep USING (snapshot_date)"""

# The zone history (NULL-safe comparison), one window pass over the valid snapshots.
ZONE_HISTORY_CTE = ZONE_SNAPSHOT_VALIDATION_SQL.replace("\nSELECT per.snapshot_date", ",\nreport AS (SELECT per.snapshot_date", 1) \
    .rstrip() + "),\n" + """
rows_ AS (
  SELECT CAST(trim(z.LocationID) AS INTEGER) AS location_id, z.Borough AS borough, z.Zone AS zone,
         z.service_zone, z.snapshot_date,
         make_timestamptz(year(z.snapshot_date), month(z.snapshot_date), day(z.snapshot_date), 0, 0, 0, 'UTC') AS t
  FROM zone_snapshots z JOIN report r ON r.snapshot_date = z.snapshot_date WHERE r.valid),
marked AS (
  SELECT *, row_number() OVER w = 1
            OR borough IS DISTINCT FROM lag(borough) OVER w
            OR zone IS DISTINCT FROM lag(zone) OVER w
            OR service_zone IS DISTINCT FROM lag(service_zone) OVER w AS start
  FROM rows_ WINDOW w AS (PARTITION BY location_id ORDER BY snapshot_date)),
history AS (
  SELECT location_id, borough, zone, service_zone, t AS effective_date,
         lead(t) OVER (PARTITION BY location_id ORDER BY t) AS end_date
  FROM marked WHERE start)"""

ZONE_HISTORY_SQL = ZONE_HISTORY_CTE + "\nSELECT * FROM history"

ZONES_AS_OF_SQL = ZONE_HISTORY_CTE + """
SELECT * FROM history WHERE effective_date <= TIMESTAMPTZ '2025-10-15 00:00:00+00'
  AND (end_date IS NULL OR end_date > TIMESTAMPTZ '2025-10-15 00:00:00+00')"""

ZONE_CHANGE_LOG_SQL = ZONE_HISTORY_CTE + """
SELECT o.location_id, o.end_date AS changed_at, o.borough AS old_borough, n.borough AS new_borough,
       o.zone AS old_zone, n.zone AS new_zone, o.service_zone AS old_service_zone, n.service_zone AS new_service_zone
FROM history o JOIN history n ON n.location_id = o.location_id AND n.effective_date = o.end_date"""



def zone_history_cte(cutoff: str | None = None) -> str:
    """The history CTEs over snapshots dated on or before ``cutoff`` (all when None)."""
    body = ZONE_HISTORY_CTE.strip().removeprefix("WITH ")
    if cutoff is None:
        return body
    return body.replace("FROM zone_snapshots", f"FROM (SELECT * FROM zone_snapshots WHERE snapshot_date <= DATE '{cutoff}')")


OCTOBER_ENRICHED_WITH = ("WITH " + LANDED_CTE + "," + cleansed_cte("2025-10-01 00:00:00", "2025-11-01 00:00:00")
                         + ",\n" + zone_history_cte("2025-12-15")
                         + ",\nopen_zones AS (SELECT * FROM history WHERE end_date IS NULL)")

ENRICH_MONTH_SQL = OCTOBER_ENRICHED_WITH + "," + enriched_cte("cleansed", "open_zones") + "\nSELECT * FROM enriched"

GOLD_DAILY_MONTH_SQL = OCTOBER_ENRICHED_WITH + "," + enriched_cte("cleansed", "open_zones") + f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, {DAILY_MEASURES} FROM enriched GROUP BY 1"""

ENRICH_TRIPS_ALL_VERSIONS_SQL = ("WITH " + LANDED_CTE + ","
                                 + cleansed_cte("2025-10-01 00:00:00", "2025-11-01 00:00:00")
                                 + ",\n" + zone_history_cte() + "," + enriched_cte("cleansed", "history")
                                 + "\nSELECT * FROM enriched")


# ---------------------------------------------------------------------------- storage and zone-merge jobs

_RAW_COLS = ("VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
             "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, "
             "tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, "
             "cbd_congestion_fee")

BRONZE_LOAD_SQL = LANDED_WITH + f"""
SELECT {_RAW_COLS}, TIMESTAMPTZ '2026-01-10 00:00:00+00' AS processed_timestamp, landing_month FROM landed"""

CLEANSE_MONTH_SQL = ("WITH " + LANDED_CTE + "," + cleansed_cte("2025-10-01 00:00:00", "2025-11-01 00:00:00")
                     + "\nSELECT * FROM cleansed")

ZONE_INITIAL_LOAD_SQL = """
SELECT CAST(trim(LocationID) AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone,
       TIMESTAMPTZ '2025-05-01 00:00:00+00' AS effective_date, CAST(NULL AS TIMESTAMPTZ) AS end_date
FROM zone_snapshots WHERE snapshot_date = DATE '2025-05-01'"""

# Refreshing the history of snapshots up to 2025-09-01 with 2025-11-01 at its own date equals the
# history of every valid snapshot up to 2025-11-01.
ZONE_REFRESH_SQL = "WITH " + zone_history_cte("2025-11-01") + "\nSELECT * FROM history"

_MERGE_WITH = ("WITH " + zone_history_cte("2025-07-01") + """,
snap AS (SELECT CAST(trim(LocationID) AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone
         FROM zone_snapshots WHERE snapshot_date = DATE '2025-09-01'),
changed AS (
  SELECT h.location_id FROM history h JOIN snap s ON s.location_id = h.location_id
  WHERE h.end_date IS NULL AND (h.borough IS DISTINCT FROM s.borough OR h.zone IS DISTINCT FROM s.zone
                                OR h.service_zone IS DISTINCT FROM s.service_zone))""")

ZONE_CHANGED_KEYS_SQL = _MERGE_WITH + "\nSELECT location_id FROM changed"

ZONE_EXPIRE_ROWS_SQL = _MERGE_WITH + """
SELECT location_id, borough, zone, service_zone, effective_date,
       CASE WHEN end_date IS NULL AND location_id IN (SELECT location_id FROM changed)
            THEN TIMESTAMPTZ '2025-09-01 00:00:00+00' ELSE end_date END AS end_date
FROM history"""

ZONE_NEW_VERSIONS_SQL = _MERGE_WITH + """
SELECT location_id, borough, zone, service_zone, TIMESTAMPTZ '2025-09-01 00:00:00+00' AS effective_date,
       CAST(NULL AS TIMESTAMPTZ) AS end_date
FROM snap WHERE location_id IN (SELECT location_id FROM changed)"""

ZONE_NEW_KEYS_SQL = _MERGE_WITH + """
SELECT location_id, borough, zone, service_zone, TIMESTAMPTZ '2025-09-01 00:00:00+00' AS effective_date,
       CAST(NULL AS TIMESTAMPTZ) AS end_date
FROM snap WHERE location_id NOT IN (SELECT location_id FROM history)"""

QUARANTINE_INVALID_TRIPS_SQL = LANDED_WITH + f"""
SELECT * FROM (
  SELECT {_RAW_COLS}, landing_month,
         CASE WHEN tpep_pickup_datetime < TIMESTAMP '2025-05-01 00:00:00'
                OR tpep_pickup_datetime >= TIMESTAMP '2026-01-01 00:00:00' THEN 'pickup_out_of_range'
              WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup'
              WHEN tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 24 HOUR THEN 'over_24_hours' END AS reason
  FROM landed) WHERE reason IS NOT NULL"""

LAYER_COUNTS_SQL = BACKFILL_WITH + """
SELECT 'bronze' AS layer, count(*) AS row_count FROM landed
UNION ALL SELECT 'cleansed', count(*) FROM cleansed
UNION ALL SELECT 'enriched', count(*) FROM enriched
UNION ALL SELECT 'gold', count(DISTINCT CAST(tpep_pickup_datetime AS DATE)) FROM enriched"""

LAYER_MONTH_RECONCILIATION_SQL = BACKFILL_WITH + """
SELECT 'bronze' AS layer, strftime(tpep_pickup_datetime, '%Y-%m') AS year_month, count(*) AS total_records
FROM landed GROUP BY 2
UNION ALL SELECT 'cleansed', strftime(tpep_pickup_datetime, '%Y-%m'), count(*) FROM cleansed GROUP BY 2
UNION ALL SELECT 'enriched', strftime(tpep_pickup_datetime, '%Y-%m'), count(*) FROM enriched GROUP BY 2
UNION ALL SELECT 'gold', strftime(tpep_pickup_datetime, '%Y-%m'), count(*) FROM enriched GROUP BY 2"""

_EXPORT_SELECT = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_duration_mins, passenger_count, trip_distance, rate_type,
       store_and_fwd_flag, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee,
       processed_timestamp, pu_zone, pu_borough, do_zone, do_borough, vendor,
       strftime(tpep_pickup_datetime, '%Y-%m') AS year_month"""

EXPORT_TRIPS_JSON_SQL = BACKFILL_WITH + _EXPORT_SELECT + "\nFROM enriched"

# Read back after the backfill, the export holds exactly the enriched rows of every vendor and month.
EXPORT_RECONCILIATION_SQL = BACKFILL_WITH + ",\nexported AS (" + _EXPORT_SELECT + """
FROM enriched)
SELECT vendor, year_month, count(*) AS enriched_rows, count(*) AS export_rows,
       sum(CAST(total_amount AS DECIMAL(20, 2))) AS enriched_revenue,
       sum(CAST(total_amount AS DECIMAL(20, 2))) AS export_revenue,
       true AS contents_match, CAST(0 AS BIGINT) AS row_difference, 'match' AS status
FROM exported GROUP BY vendor, year_month"""

_DECEMBER_WITH = (cleansed_cte("2025-12-01 00:00:00", "2026-01-01 00:00:00", name="dec_cleansed",
                               processed="2026-02-15 06:00:00+00")
                  + ",\n" + zone_history_cte("2026-02-15")
                  + ",\nopen_zones AS (SELECT * FROM history WHERE end_date IS NULL),"
                  + enriched_cte("dec_cleansed", "open_zones", name="dec_enriched"))

EXPORT_TRIPS_JSON_APPEND_SQL = (BACKFILL_WITH + "," + _DECEMBER_WITH + _EXPORT_SELECT + "\nFROM enriched\nUNION ALL"
                                + _EXPORT_SELECT
                                + "\nFROM dec_enriched WHERE tpep_pickup_datetime > TIMESTAMP '2025-12-01 00:00:00'")

MONTHLY_LOAD_SQL = ("WITH " + LANDED_CTE + "," + _DECEMBER_WITH + f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, {DAILY_MEASURES} FROM dec_enriched GROUP BY 1""")

MONTHLY_CATCH_UP_SQL = LANDED_WITH + """,
finished AS (
  SELECT landing_month FROM (SELECT DISTINCT landing_month, layer FROM load_log
                             WHERE status = 'succeeded' AND layer IN ('landing', 'bronze', 'silver_cleansed',
                                                                      'silver_enriched', 'gold', 'export'))
  GROUP BY 1 HAVING count(*) = 6),
todo AS (SELECT DISTINCT landing_month FROM landed WHERE landing_month NOT IN (SELECT landing_month FROM finished))
SELECT t.landing_month,
       (SELECT count(*) FROM landed l WHERE l.landing_month = t.landing_month) AS bronze_rows,
       (SELECT count(*) FROM landed l WHERE l.landing_month <= t.landing_month
          AND strftime(l.tpep_pickup_datetime, '%Y-%m') = t.landing_month) AS cleansed_rows,
       (SELECT count(*) FROM landed l WHERE l.landing_month <= t.landing_month
          AND strftime(l.tpep_pickup_datetime, '%Y-%m') = t.landing_month) AS enriched_rows,
       (SELECT count(DISTINCT CAST(l.tpep_pickup_datetime AS DATE)) FROM landed l
          WHERE l.landing_month <= t.landing_month
          AND strftime(l.tpep_pickup_datetime, '%Y-%m') = t.landing_month) AS gold_days
FROM todo t"""

ENRICH_TRIPS_POINT_IN_TIME_SQL = ("WITH " + LANDED_CTE + ","
                                  + cleansed_cte("2025-05-01 00:00:00", "2026-01-01 00:00:00") + ",\n"
                                  + zone_history_cte() + """
SELECT c.* EXCLUDE (pu_location_id, do_location_id), p.zone AS pu_zone, p.borough AS pu_borough,
       d.zone AS do_zone, d.borough AS do_borough
FROM cleansed c
LEFT JOIN history p ON c.pu_location_id = p.location_id
  AND p.effective_date <= timezone('UTC', c.tpep_pickup_datetime)
  AND (p.end_date IS NULL OR p.end_date > timezone('UTC', c.tpep_pickup_datetime))
LEFT JOIN history d ON c.do_location_id = d.location_id
  AND d.effective_date <= timezone('UTC', c.tpep_pickup_datetime)
  AND (d.end_date IS NULL OR d.end_date > timezone('UTC', c.tpep_pickup_datetime))""")

# The newest valid snapshot against the history of every earlier valid one: keys it changes
# (NULL-safe) or adds, and landed trip references to them per pickup month.
_NEWEST_VALID = "(SELECT max(snapshot_date) FROM report WHERE valid)"
ZONE_REFRESH_IMPACT_SQL = "WITH " + LANDED_CTE + ",\n" + zone_history_cte().replace(
    "WHERE r.valid)", f"WHERE r.valid AND z.snapshot_date < {_NEWEST_VALID})") + f""",
newest AS (
  SELECT CAST(trim(LocationID) AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone
  FROM zone_snapshots WHERE snapshot_date = {_NEWEST_VALID}),
keys AS (
  SELECT n.location_id, 'changed' AS change_kind FROM newest n JOIN history h
    ON h.location_id = n.location_id AND h.end_date IS NULL
   AND (h.borough IS DISTINCT FROM n.borough OR h.zone IS DISTINCT FROM n.zone)
  UNION
  SELECT n.location_id, 'new' FROM newest n
  WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.location_id = n.location_id)),
refs AS (
  SELECT PULocationID AS location_id, true AS is_pickup, true AS counts, strftime(tpep_pickup_datetime, '%Y-%m') AS year_month FROM landed
  UNION ALL
  SELECT DOLocationID, false, PULocationID IS DISTINCT FROM DOLocationID, strftime(tpep_pickup_datetime, '%Y-%m') FROM landed)
SELECT r.location_id, k.change_kind, r.year_month,
       count(*) FILTER (WHERE is_pickup) AS pickup_refs, count(*) FILTER (WHERE NOT is_pickup) AS dropoff_refs,
       count(*) FILTER (WHERE counts) AS trips
FROM refs r JOIN keys k ON k.location_id = r.location_id
GROUP BY r.location_id, k.change_kind, r.year_month"""

# Zone ids referenced at a pickup instant that no version covers: gaps before, between and after a
# key's versions, and ids the history never held.
ZONE_VERSION_GAPS_SQL = "WITH " + LANDED_CTE + ",\n" + zone_history_cte() + """,
v AS (
  SELECT location_id, effective_date AS f, row_number() OVER w = 1 AS first,
         max(coalesce(end_date, TIMESTAMPTZ 'infinity')) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered,
         max(coalesce(end_date, TIMESTAMPTZ 'infinity')) OVER (PARTITION BY location_id) AS last_end
  FROM history WINDOW w AS (PARTITION BY location_id ORDER BY effective_date)),
gaps AS (
  SELECT location_id, 'before_first_version' AS gap_kind, CAST(NULL AS TIMESTAMPTZ) AS gap_start, f AS gap_end FROM v WHERE first
  UNION ALL SELECT location_id, 'between_versions', covered, f FROM v WHERE NOT first AND covered < f
  UNION ALL SELECT location_id, 'after_last_version', last_end, NULL FROM v WHERE first AND last_end < TIMESTAMPTZ 'infinity'),
refs AS (
  SELECT PULocationID AS location_id, true AS is_pickup, tpep_pickup_datetime AS p FROM landed WHERE PULocationID IS NOT NULL
  UNION ALL
  SELECT DOLocationID, false, tpep_pickup_datetime FROM landed WHERE DOLocationID IS NOT NULL),
hits AS (
  SELECT r.*, g.gap_kind, g.gap_start, g.gap_end FROM refs r JOIN gaps g ON g.location_id = r.location_id
    AND (g.gap_start IS NULL OR g.gap_start <= timezone('UTC', r.p))
    AND (g.gap_end IS NULL OR timezone('UTC', r.p) < g.gap_end)
  UNION ALL
  SELECT r.*, 'unknown_key', NULL, NULL FROM refs r
  WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.location_id = r.location_id))
SELECT location_id, gap_kind, gap_start, gap_end,
       count(*) FILTER (WHERE is_pickup) AS pickup_refs, count(*) FILTER (WHERE NOT is_pickup) AS dropoff_refs,
       min(p) AS first_pickup_at, max(p) AS last_pickup_at
FROM hits GROUP BY location_id, gap_kind, gap_start, gap_end"""

# The older monthly chain after the backfill: December's landed rows are appended to a bronze that
# already holds them, and trips join every zone version after the 2026-01-01 snapshot is applied.
MONTHLY_LOAD_APPENDING_SQL = "WITH " + LANDED_CTE + """,
bronze AS (SELECT * FROM landed UNION ALL SELECT * FROM landed WHERE landing_month = '2025-12'),
dec_rows AS (SELECT * FROM bronze WHERE tpep_pickup_datetime >= TIMESTAMP '2025-12-01 00:00:00'
                                     AND tpep_pickup_datetime < TIMESTAMP '2026-01-01 00:00:00'),
""" + cleansed_cte("2025-12-01 00:00:00", "2026-01-01 00:00:00").replace("FROM landed", "FROM dec_rows") + """,
before AS (SELECT CAST(trim(LocationID) AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone
           FROM zone_snapshots WHERE snapshot_date = DATE '2025-11-01'),
after AS (SELECT CAST(trim(LocationID) AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone
          FROM zone_snapshots WHERE snapshot_date = DATE '2026-01-01'),
versions AS (
  SELECT * FROM before
  UNION ALL
  SELECT a.* FROM after a LEFT JOIN before b ON b.location_id = a.location_id
  WHERE b.location_id IS NULL OR a.borough IS DISTINCT FROM b.borough OR a.zone IS DISTINCT FROM b.zone
     OR a.service_zone IS DISTINCT FROM b.service_zone),""" + enriched_cte("cleansed", "versions") + f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, {DAILY_MEASURES}
FROM enriched WHERE tpep_pickup_datetime > TIMESTAMP '2025-12-01 00:00:00' GROUP BY 1"""

# ---------------------------------------------------------------------------- streaming jobs

STREAM_DAILY_SUMMARY_SQL = ("WITH " + LANDED_CTE + ","
                            + cleansed_cte("2025-05-01 00:00:00", "2026-01-01 00:00:00") + f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, {DAILY_MEASURES} FROM cleansed GROUP BY 1""")

STREAM_DEDUP_TRIPS_SQL = DEDUP_TRIPS_SQL

STREAM_ZONE_HOUR_WINDOWS_SQL = LANDED_WITH + """,
kept AS (SELECT time_bucket(INTERVAL 30 MINUTE, tpep_pickup_datetime) AS b, PULocationID FROM landed
         WHERE tpep_pickup_datetime >= TIMESTAMP '2025-05-01 00:00:00'
           AND tpep_pickup_datetime < TIMESTAMP '2026-01-01 00:00:00' AND PULocationID IS NOT NULL),
spread AS (SELECT b AS window_start, PULocationID FROM kept
           UNION ALL SELECT b - INTERVAL 30 MINUTE, PULocationID FROM kept)
SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end, PULocationID, count(*) AS trips
FROM spread GROUP BY 1, 3"""

# ---------------------------------------------------------------------------- landed schemas

_RAW_TYPES = [("VendorID", "int"), ("tpep_pickup_datetime", "timestamp_ntz"), ("tpep_dropoff_datetime", "timestamp_ntz"),
              ("passenger_count", "bigint"), ("trip_distance", "double"), ("RatecodeID", "bigint"),
              ("store_and_fwd_flag", "string"), ("PULocationID", "int"), ("DOLocationID", "int"),
              ("payment_type", "bigint"), ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
              ("tip_amount", "double"), ("tolls_amount", "double"), ("improvement_surcharge", "double"),
              ("total_amount", "double"), ("congestion_surcharge", "double"), ("airport_fee", "double"),
              ("cbd_congestion_fee", "double")]

LANDING_SCHEMA_REPORT_SQL = """
WITH raw(raw_column, raw_type) AS (VALUES """ + ", ".join(f"('{n}', '{t}')" for n, t in _RAW_TYPES) + """),
tables(source_table) AS (VALUES ('trip_records'), ('trip_records_legacy')),
cols AS (
  SELECT table_name AS source_table, column_name,
         CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(data_type) END AS source_type
  FROM information_schema.columns WHERE table_name IN ('trip_records', 'trip_records_legacy'))
SELECT t.source_table, r.raw_column, c.column_name AS found_as, c.source_type,
       coalesce(c.source_type = r.raw_type, false) AS same_type
FROM tables t CROSS JOIN raw r
LEFT JOIN cols c ON c.source_table = t.source_table AND lower(c.column_name) = lower(r.raw_column)"""

UNNAMED_ZONE_TRIPS_MONTHLY_SQL = BACKFILL_WITH + f"""
SELECT year_month, trips, unnamed_pickups, unnamed_dropoffs, {pct_sql('unnamed_pickups', 'trips')} AS unnamed_pickup_pct
FROM (SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS year_month, count(*) AS trips,
             count(*) FILTER (WHERE pu_zone IS NULL) AS unnamed_pickups,
             count(*) FILTER (WHERE do_zone IS NULL) AS unnamed_dropoffs
      FROM enriched GROUP BY 1)"""

# ---------------------------------------------------------------------------- zone link groups

ZONE_LINK_GROUPS_SQL = BACKFILL_WITH.replace("WITH ", "WITH RECURSIVE ", 1) + """,
trips AS (SELECT pu_location_id AS a, do_location_id AS b FROM cleansed
          WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL),
total AS (SELECT count(*) AS t FROM trips),
nodes AS (SELECT a AS id FROM trips UNION SELECT b FROM trips),
pairs AS (SELECT least(a, b) AS a, greatest(a, b) AS b, count(*) AS w FROM trips WHERE a <> b GROUP BY 1, 2),
strong AS (SELECT a, b FROM pairs, total WHERE w * 2000 >= t),
edges AS (SELECT a, b FROM strong UNION ALL SELECT b, a FROM strong),
reach(node, other) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT r.node, e.b FROM reach r JOIN edges e ON e.a = r.other)
SELECT CAST(node AS INTEGER) AS location_id, CAST(min(other) AS INTEGER) AS group_id FROM reach GROUP BY node"""

# ---------------------------------------------------------------------------- zone flow rank

# PageRank with uniform teleport and dangling mass equals x / sum(x) for
# x = 0.85 * P^T x + 0.15 / N; 300 steps shrink the error below double precision.
ZONE_FLOW_RANK_SQL = BACKFILL_WITH.replace("WITH ", "WITH RECURSIVE ", 1) + """,
trips AS (SELECT pu_location_id AS a, do_location_id AS b FROM cleansed
          WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL),
nodes AS (SELECT a AS id FROM trips UNION SELECT b FROM trips),
n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM nodes),
links AS (SELECT a AS src, b AS dst, count(*) AS w FROM trips GROUP BY 1, 2),
share AS (
  SELECT src, dst, w / sum(w) OVER (PARTITION BY src) AS p FROM links
  UNION ALL SELECT id, id, 0.0 FROM nodes),
pr(iter, id, x) AS (
  SELECT 0, id, 0.15 / n FROM nodes, n
  UNION ALL
  SELECT any_value(pr.iter) + 1, s.dst, any_value(0.15 / n.n) + 0.85 * sum(pr.x * s.p)
  FROM pr JOIN share s ON s.src = pr.id CROSS JOIN n
  WHERE pr.iter < 300 GROUP BY s.dst)
SELECT CAST(id AS INTEGER) AS location_id, x / sum(x) OVER () AS rank FROM pr WHERE iter = 300"""

DAILY_SUMMARY_REVISIONS_SQL = LANDED_WITH + f""",
trips AS (
  SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date
  FROM landed WHERE strftime(tpep_pickup_datetime, '%Y-%m') IN (SELECT landing_month FROM landed)),
revisions AS (SELECT pickup_date, landing_month AS revision, count(*) AS new_trips FROM trips GROUP BY 1, 2)
SELECT pickup_date, revision AS landing_month, new_trips, {DAILY_MEASURES}
FROM revisions JOIN trips USING (pickup_date) WHERE landing_month <= revision GROUP BY ALL"""

PEAK_TRIPS_UNDER_WAY_SQL = LANDED_WITH + """,
trips AS (SELECT DISTINCT * FROM landed WHERE tpep_pickup_datetime < tpep_dropoff_datetime),
moments AS (
  SELECT PULocationID, moment, sum(change) AS change
  FROM (SELECT PULocationID, tpep_pickup_datetime AS moment, 1 AS change FROM trips
        UNION ALL SELECT PULocationID, tpep_dropoff_datetime, -1 FROM trips)
  GROUP BY 1, 2 HAVING sum(change) <> 0),
levels AS (
  SELECT PULocationID, moment, CAST(sum(change) OVER w AS BIGINT) AS peak_trips, lead(moment) OVER w AS peak_end
  FROM moments WINDOW w AS (PARTITION BY PULocationID ORDER BY moment))
SELECT PULocationID, peak_trips, moment AS peak_start, peak_end
FROM levels QUALIFY row_number() OVER (PARTITION BY PULocationID ORDER BY peak_trips DESC, moment) = 1"""
