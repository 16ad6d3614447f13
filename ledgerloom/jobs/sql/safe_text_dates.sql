-- Disbursed and rejected dates parsed as real Y-M-D dates; else NULL.
WITH v AS (SELECT disbursed_date AS raw FROM txn_messages UNION SELECT rejected_date FROM txn_messages),
t AS (SELECT raw, trim(raw, {WS}) AS t FROM v WHERE raw IS NOT NULL)
SELECT raw, CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE) END AS value
FROM t
