-- Cleaned part keys added, dropped or re-described between the two newest part-master loads.
WITH d AS (SELECT DISTINCT snapshot_date FROM part_master ORDER BY snapshot_date DESC LIMIT 2),
n AS (SELECT max(snapshot_date) AS n, min(snapshot_date) AS p FROM d),
r AS (
  SELECT coalesce(nullif(replace(trim(part_prefix_num, {WS}), chr(0), ''), ''), '') || '|' ||
         coalesce(nullif(replace(trim(part_base_num, {WS}), chr(0), ''), ''), '') || '|' ||
         coalesce(nullif(replace(trim(part_suffix_num, {WS}), chr(0), ''), ''), '') || '|' ||
         coalesce(nullif(replace(trim(part_control_num, {WS}), chr(0), ''), ''), '') AS part_key,
         trim(part_desc, {WS}) AS descr, snapshot_date = n.n AS in_n, snapshot_date = n.p AS in_p
  FROM part_master, n WHERE snapshot_date IN (n.n, n.p)),
per_desc AS (SELECT part_key, descr, bool_or(in_n) AS in_n, bool_or(in_p) AS in_p FROM r GROUP BY part_key, descr),
per_key AS (SELECT part_key, bool_or(in_n) AS in_n, bool_or(in_p) AS in_p, bool_or(in_n <> in_p) AS differs FROM per_desc GROUP BY part_key)
SELECT part_key, CASE WHEN in_n AND NOT in_p THEN 'added' WHEN in_p AND NOT in_n THEN 'dropped' ELSE 'changed' END AS change
FROM per_key WHERE (in_n AND NOT in_p) OR (in_p AND NOT in_n) OR differs
