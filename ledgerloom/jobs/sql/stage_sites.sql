-- Union of both site extracts, trimmed, whole-row distinct.
SELECT trim(site_code, {WS}) AS site_code, trim(site_name, {WS}) AS site_name, trim(country_alpha2, {WS}) AS country_alpha2 FROM sites_a
UNION
SELECT trim(site_code, {WS}), trim(site_name, {WS}), trim(country_alpha2, {WS}) FROM sites_b
