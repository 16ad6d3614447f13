-- Landing lag after the business date per plant and business month, with the lower median.
WITH t AS (
  SELECT trim(plant, {WS}) AS plant, date_trunc('month', source_business_date)::DATE AS month,
         date_diff('day', source_business_date, CAST(ingest_ts AS DATE)) AS lag
  FROM txn_messages WHERE source_business_date IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY plant, month ORDER BY lag) AS pos, count(*) OVER (PARTITION BY plant, month) AS n FROM t)
SELECT plant, month, count(*) AS rows, max(lag)::INT AS max_lag_days,
       count(*) FILTER (WHERE lag > 7) AS late_7, count(*) FILTER (WHERE lag > 30) AS late_30,
       min(lag) FILTER (WHERE pos = ceil(n / 2.0))::INT AS median_lag_days
FROM r GROUP BY plant, month
