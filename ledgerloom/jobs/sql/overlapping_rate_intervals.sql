-- Raw currency series that trim to one code and overlap in time.
WITH d AS (SELECT DISTINCT currency AS raw, effective_date FROM fx_rates),
iv AS (SELECT raw, effective_date,
         coalesce(lead(effective_date) OVER (PARTITION BY raw ORDER BY effective_date), DATE '9999-12-31') AS e,
         trim(raw, {WS}) AS code FROM d)
SELECT a.code AS currency, a.raw AS raw_a, a.effective_date AS start_a, b.raw AS raw_b, b.effective_date AS start_b
FROM iv a JOIN iv b ON a.code = b.code AND a.raw < b.raw AND a.effective_date < b.e AND b.effective_date < a.e
