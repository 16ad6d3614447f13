-- Rate ratios (trimmed) and work standards of eligible rows (untrimmed) as exact decimals.
WITH e AS (
  SELECT * FROM txn_messages
  WHERE source_business_date IS NOT NULL AND trim(status, {WS}) = 'PROCESSED'
    AND trim(txn_rule_code, {WS}) IN ('51','51E','34','64','64C','50','80','80E','80U','80V','80W','58','74','CE','PC')),
v AS (
  SELECT 'usd_ratio' AS field, trim(usd_ratio, {WS}) AS raw FROM fx_rates
  UNION SELECT 'unit_current_work_std_num', unit_current_work_std_num FROM e
  UNION SELECT 'unit_budgted_work_std_num', unit_budgted_work_std_num FROM e)
SELECT field, raw, CAST(raw AS DECIMAL(38,9)) AS value FROM v WHERE raw IS NOT NULL
