-- Versions delivered more than once, per plant and month of the first landing.
WITH v AS (
  SELECT trim(object_storage_id, {WS}) AS k0, txn_last_update_timestamp AS k1, part_prefix_num AS k2, part_base_num AS k3,
         part_suffix_num AS k4, part_control_num AS k5, trim(txn_rule_code, {WS}) AS k6,
         count(*) AS n, min((ingest_ts, trim(plant, {WS}))) AS first
  FROM txn_messages GROUP BY ALL),
d AS (
  SELECT trim(object_storage_id, {WS}) AS k0, txn_last_update_timestamp AS k1, part_prefix_num AS k2, part_base_num AS k3,
         part_suffix_num AS k4, part_control_num AS k5, trim(txn_rule_code, {WS}) AS k6, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM txn_messages) GROUP BY ALL)
SELECT v.first[2] AS plant, date_trunc('month', v.first[1])::DATE AS month, count(*) AS versions,
  count(*) FILTER (WHERE n > 1) AS redelivered, sum(n - 1)::BIGINT AS extra_rows, sum(n - distinct_rows)::BIGINT AS exact_repeats
FROM v JOIN d ON v.k0 IS NOT DISTINCT FROM d.k0 AND v.k1 IS NOT DISTINCT FROM d.k1 AND v.k2 IS NOT DISTINCT FROM d.k2
  AND v.k3 IS NOT DISTINCT FROM d.k3 AND v.k4 IS NOT DISTINCT FROM d.k4 AND v.k5 IS NOT DISTINCT FROM d.k5 AND v.k6 IS NOT DISTINCT FROM d.k6
GROUP BY ALL
