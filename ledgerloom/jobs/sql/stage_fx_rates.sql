-- Rate intervals per trimmed currency with exact ratios.
WITH r0 AS (
  SELECT trim(currency, {WS}) AS currency, effective_date, CAST(trim(usd_ratio, {WS}) AS DECIMAL(38,9)) AS usd_ratio FROM fx_rates),
d AS (SELECT DISTINCT currency, effective_date FROM r0),
iv AS (SELECT currency, effective_date,
         coalesce(lead(effective_date) OVER (PARTITION BY currency ORDER BY effective_date), DATE '9999-12-31') AS effective_out
       FROM d)
SELECT DISTINCT r0.currency, r0.effective_date, iv.effective_out, r0.usd_ratio
FROM r0 JOIN iv ON r0.currency = iv.currency AND r0.effective_date = iv.effective_date
