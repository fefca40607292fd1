"""Product and location jobs: demand, profit, planned bookings and the places where devices were seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assetflow.operators.booking_plan import booking_plan
from assetflow.operators.locations import location_history
from assetflow.operators.products import demand_forecast, peak_demand, product_profit
from assetflow.plans import params as P
from assetflow.plans.common import load

PEAK_DEMAND_SQL = """
WITH names AS (SELECT id, name, lower(strip_accents(replace(rtrim(name), 'ß', 'ss'))) AS k FROM devices),
shown AS (SELECT k, min(name) AS product, count(*) AS owned FROM names GROUP BY k),
held AS (SELECT n.k, jd.device_id, jd.assigned_at AS a,
                CASE WHEN jd.status = 'assigned' THEN TIMESTAMP '9999-01-01' ELSE jd.returned_at END AS e
         FROM job_devices jd JOIN names n ON n.id = jd.device_id),
valid AS (SELECT * FROM held WHERE e > a),
moments AS (SELECT DISTINCT k, a AS moment FROM valid),
levels AS (SELECT m.k, m.moment, count(DISTINCT v.device_id) AS n FROM moments m JOIN valid v ON v.k = m.k AND v.a <= m.moment AND m.moment < v.e GROUP BY ALL),
best AS (SELECT k, moment, n, row_number() OVER (PARTITION BY k ORDER BY n DESC, moment) AS place FROM levels)
SELECT s.product, s.owned, coalesce(b.n, 0) AS peak_out, b.moment AS peak_at FROM shown s LEFT JOIN best b ON b.k = s.k AND b.place = 1
"""


def run_peak_demand(spark: SparkSession, base: str) -> DataFrame:
    return peak_demand(*load(spark, base, "devices", "job_devices"))


PRODUCT_PROFIT_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
names AS (SELECT id, name, lower(strip_accents(replace(rtrim(name), 'ß', 'ss'))) AS k FROM devices),
rent AS (
  SELECT jd.device_id, count(*) AS n, sum(coalesce(jd.custom_price, r.itemcostperday, 0)) AS income
  FROM job_devices jd LEFT JOIN device_rates r ON r.device_id = jd.device_id
  JOIN days ON day >= CAST(jd.assigned_at AS DATE) AND (jd.status = 'assigned' OR day <= CAST(jd.returned_at AS DATE))
  GROUP BY 1),
cost AS (SELECT device_id, sum(coalesce(cost, 0)) AS cost FROM maintenance_log
         WHERE CAST(performed_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' GROUP BY 1)
SELECT min(d.name) AS product, count(*) AS devices, coalesce(sum(rent.n), 0) AS device_days, coalesce(sum(rent.income), 0) AS income,
       coalesce(sum(cost.cost), 0) AS maintenance, coalesce(sum(rent.income), 0) - coalesce(sum(cost.cost), 0) AS profit
FROM names d LEFT JOIN rent ON rent.device_id = d.id LEFT JOIN cost ON cost.device_id = d.id GROUP BY d.k
"""


def run_product_profit(spark: SparkSession, base: str) -> DataFrame:
    return product_profit(*load(spark, base, "devices", "job_devices", "device_rates", "maintenance_log"), *P.PROFIT_PERIOD)


DEMAND_FORECAST_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
kinds AS (SELECT id, type, lower(strip_accents(replace(rtrim(type), 'ß', 'ss'))) AS k FROM devices),
types AS (SELECT k, min(type) AS type FROM kinds GROUP BY k),
rentals AS (SELECT t.k, CAST(jd.assigned_at AS DATE) AS day FROM job_devices jd JOIN kinds t ON t.id = jd.device_id)
SELECT d.day, t.type,
  (SELECT count(*) FROM rentals r WHERE r.k IS NOT DISTINCT FROM t.k AND r.day = d.day) AS actual,
  (SELECT count(*) FROM rentals r WHERE r.k IS NOT DISTINCT FROM t.k AND r.day < DATE '2024-06-01' AND r.day >= DATE '2024-03-02'
   AND dayofweek(r.day) = dayofweek(d.day)) / 13.0 AS forecast
FROM types t CROSS JOIN days d
"""


def run_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    return demand_forecast(*load(spark, base, "devices", "job_devices"), *P.DEMAND_MONTH)


LOCATION_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT id, device_id, scan_timestamp AS ts, location, lower(strip_accents(replace(rtrim(location), 'ß', 'ss'))) AS k
           FROM scans WHERE device_id IS NOT NULL AND scan_timestamp IS NOT NULL AND trim(location) <> ''),
moves AS (SELECT *, CASE WHEN k IS NOT DISTINCT FROM lag(k) OVER (PARTITION BY device_id ORDER BY ts, id) THEN 0 ELSE 1 END AS moved FROM s),
stays AS (SELECT *, sum(moved) OVER (PARTITION BY device_id ORDER BY ts, id) AS stay FROM moves)
SELECT device_id, stay, arg_min(location, (ts, id)) AS location, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS scan_count
FROM stays GROUP BY device_id, stay
"""


def run_location_history(spark: SparkSession, base: str) -> DataFrame:
    return location_history(*load(spark, base, "scans"))


def run_booking_plan(spark: SparkSession, base: str) -> DataFrame:
    return booking_plan(*load(spark, base, "job_devices", "jobs", "devices"), P.PLAN_FROM)
