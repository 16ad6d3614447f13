-- Cost amounts read as exact decimals rounded half away from zero to nine places; else NULL.
WITH v AS (
  SELECT cusinv_cost_amt AS raw FROM txn_messages UNION SELECT ep_cost_amt FROM txn_messages
  UNION SELECT le_cost_amt FROM txn_messages UNION SELECT po_unit_cost_amt FROM txn_messages
  UNION SELECT tp_unit_cost_amt FROM txn_messages),
t AS (SELECT raw, trim(raw, {WS}) AS t FROM v WHERE raw IS NOT NULL)
SELECT raw,
  CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(t AS DECIMAL(38,9)) END AS value
FROM t
