-- Rows and distinct keys per load of each snapshot dimension.
SELECT 'part_master' AS dimension, snapshot_date, count(*) AS rows,
  count(DISTINCT (nullif(replace(trim(part_prefix_num, {WS}), chr(0), ''), ''), nullif(replace(trim(part_base_num, {WS}), chr(0), ''), ''),
                  nullif(replace(trim(part_suffix_num, {WS}), chr(0), ''), ''), nullif(replace(trim(part_control_num, {WS}), chr(0), ''), ''))) AS keys,
  snapshot_date = (SELECT max(snapshot_date) FROM part_master) AS is_newest
FROM part_master GROUP BY snapshot_date
UNION ALL
SELECT 'plants', snapshot_date, count(*), count(DISTINCT (trim(site_code, {WS}),)),
  snapshot_date = (SELECT max(snapshot_date) FROM plants)
FROM plants GROUP BY snapshot_date
UNION ALL
SELECT 'departments', snapshot_date, count(*), count(DISTINCT (trim(site_code, {WS}), trim(scrap_dept, {WS}))),
  snapshot_date = (SELECT max(snapshot_date) FROM departments)
FROM departments GROUP BY snapshot_date
UNION ALL
SELECT 'work_centers', snapshot_date, count(*), count(DISTINCT (trim(site_code, {WS}), trim(work_center, {WS}), trim(dept_code, {WS}))),
  snapshot_date = (SELECT max(snapshot_date) FROM work_centers)
FROM work_centers GROUP BY snapshot_date
