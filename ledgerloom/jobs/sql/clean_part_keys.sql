-- Every raw part-key value and its cleaned form.
WITH v AS (
  SELECT part_prefix_num AS raw FROM txn_messages UNION SELECT part_base_num FROM txn_messages
  UNION SELECT part_suffix_num FROM txn_messages UNION SELECT part_control_num FROM txn_messages
  UNION SELECT part_prefix_num FROM part_master UNION SELECT part_base_num FROM part_master
  UNION SELECT part_suffix_num FROM part_master UNION SELECT part_control_num FROM part_master
  UNION SELECT part_prefix_num FROM part_plant UNION SELECT part_base_num FROM part_plant
  UNION SELECT part_suffix_num FROM part_plant UNION SELECT part_control_num FROM part_plant)
SELECT raw, nullif(replace(trim(raw, {WS}), chr(0), ''), '') AS cleaned FROM v WHERE raw IS NOT NULL
