-- Site codes with more than one (name, country) across both extracts.
WITH s AS (
  SELECT trim(site_code, {WS}) AS site_code, trim(site_name, {WS}) AS site_name, trim(country_alpha2, {WS}) AS country_alpha2 FROM sites_a
  UNION
  SELECT trim(site_code, {WS}), trim(site_name, {WS}), trim(country_alpha2, {WS}) FROM sites_b)
SELECT site_code, count(*) AS variants,
       array_to_string(list_sort(list_distinct(list(site_name) FILTER (WHERE site_name IS NOT NULL))), ' | ') AS names
FROM s GROUP BY site_code HAVING count(*) >= 2
