-- Every part-plant row, trimmed, cleaned part keys, whole-row distinct.
SELECT DISTINCT
  trim(site_code, {WS}) AS site_code,
  nullif(replace(trim(part_prefix_num, {WS}), chr(0), ''), '') AS part_prefix_num,
  nullif(replace(trim(part_base_num, {WS}), chr(0), ''), '') AS part_base_num,
  nullif(replace(trim(part_suffix_num, {WS}), chr(0), ''), '') AS part_suffix_num,
  nullif(replace(trim(part_control_num, {WS}), chr(0), ''), '') AS part_control_num,
  trim(analyst_code, {WS}) AS analyst_code, budget_work_std
FROM part_plant
