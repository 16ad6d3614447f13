-- Integer-as-text fields read as 64-bit integers (decimal or 0x hex, optional sign); else NULL.
WITH v AS (
  SELECT txn_qty AS raw FROM txn_messages UNION SELECT part_four_wall_variance_qty FROM txn_messages
  UNION SELECT part_labor_hour_adj_qty FROM txn_messages UNION SELECT erp_material_doc_year FROM txn_messages
  UNION SELECT verification_cnt FROM txn_messages UNION SELECT verification_crct_cnt FROM txn_messages),
t AS (SELECT raw, trim(raw, {WS}) AS t FROM v WHERE raw IS NOT NULL)
SELECT raw,
  CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN try_cast(t AS BIGINT)
       WHEN regexp_full_match(t, '[+-]?0[xX][0-9a-fA-F]+')
         THEN (CASE WHEN t LIKE '-%' THEN -1 ELSE 1 END) * try_cast(regexp_replace(t, '^[+-]', '') AS BIGINT)
  END AS value
FROM t
