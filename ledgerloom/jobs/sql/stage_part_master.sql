-- Newest part-master load, trimmed, with cleaned part keys, whole-row distinct.
SELECT DISTINCT
  trim(site_code, {WS}) AS site_code, trim(part_num, {WS}) AS part_num,
  nullif(replace(trim(part_prefix_num, {WS}), chr(0), ''), '') AS part_prefix_num,
  nullif(replace(trim(part_base_num, {WS}), chr(0), ''), '') AS part_base_num,
  nullif(replace(trim(part_suffix_num, {WS}), chr(0), ''), '') AS part_suffix_num,
  nullif(replace(trim(part_control_num, {WS}), chr(0), ''), '') AS part_control_num,
  trim(part_desc, {WS}) AS part_desc, effective_in_date, effective_out_date
FROM part_master
WHERE snapshot_date = (SELECT max(snapshot_date) FROM part_master)
