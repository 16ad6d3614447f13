-- Newest plant load, every string trimmed, no deduplication.
SELECT trim(site_code, {WS}) AS site_code, trim(oploc, {WS}) AS oploc, trim(plant_name, {WS}) AS plant_name,
  trim(plant_code, {WS}) AS plant_code, trim(plant_subcode, {WS}) AS plant_subcode, trim(plant_type, {WS}) AS plant_type,
  trim(division_display_name, {WS}) AS division_display_name, trim(unit_type, {WS}) AS unit_type,
  trim(region, {WS}) AS region, trim(currency, {WS}) AS currency, trim(dom, {WS}) AS dom,
  trim(skilled_team, {WS}) AS skilled_team, trim(profit_center, {WS}) AS profit_center
FROM plants WHERE snapshot_date = (SELECT max(snapshot_date) FROM plants)
