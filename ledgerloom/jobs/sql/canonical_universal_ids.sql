-- Universal ids as 64-bit integers, padded or cut to ten characters.
WITH v AS (SELECT universal_id AS raw FROM departments UNION SELECT universal_id FROM work_centers),
t AS (SELECT raw, trim(raw, {WS}) AS t FROM v WHERE raw IS NOT NULL)
SELECT raw, lpad(CAST(CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN try_cast(t AS BIGINT) END AS VARCHAR), 10, '0') AS canonical
FROM t
