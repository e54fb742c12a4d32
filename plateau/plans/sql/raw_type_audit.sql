SELECT *, text_count > 0 AND null_count + numeric_count > 0 AS mixed,
  text_count > 0 AND null_count + numeric_count > 0 AND numeric_count = 0 AS missing_only
FROM (
SELECT 'lifter_name' AS column_name,
  count(*) FILTER (WHERE lifter_name IS NULL) AS null_count,
  count(*) FILTER (WHERE regexp_full_match(regexp_replace(lifter_name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')) AS numeric_count,
  count(*) FILTER (WHERE lifter_name IS NOT NULL AND NOT regexp_full_match(regexp_replace(lifter_name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')) AS text_count
FROM meet_entries
UNION ALL
SELECT 'meet_date' AS column_name,
  count(*) FILTER (WHERE meet_date IS NULL) AS null_count,
  count(*) FILTER (WHERE regexp_full_match(regexp_replace(meet_date, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')) AS numeric_count,
  count(*) FILTER (WHERE meet_date IS NOT NULL AND NOT regexp_full_match(regexp_replace(meet_date, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')) AS text_count
FROM meet_entries
UNION ALL
SELECT 'sex' AS column_name,
  count(*) FILTER (WHERE sex IS NULL) AS null_count,
  count(*) FILTER (WHERE regexp_full_match(regexp_replace(sex, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')) AS numeric_count,
  count(*) FILTER (WHERE sex IS NOT NULL AND NOT regexp_full_match(regexp_replace(sex, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')) AS text_count
FROM meet_entries
UNION ALL
SELECT 'meet_name' AS column_name,
  count(*) FILTER (WHERE meet_name IS NULL) AS null_count,
  count(*) FILTER (WHERE regexp_full_match(regexp_replace(meet_name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')) AS numeric_count,
  count(*) FILTER (WHERE meet_name IS NOT NULL AND NOT regexp_full_match(regexp_replace(meet_name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')) AS text_count
FROM meet_entries
UNION ALL
SELECT 'federation' AS column_name,
  count(*) FILTER (WHERE federation IS NULL) AS null_count,
  count(*) FILTER (WHERE regexp_full_match(regexp_replace(federation, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')) AS numeric_count,
  count(*) FILTER (WHERE federation IS NOT NULL AND NOT regexp_full_match(regexp_replace(federation, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')) AS text_count
FROM meet_entries
UNION ALL
SELECT 'division' AS column_name,
  count(*) FILTER (WHERE division IS NULL) AS null_count,
  count(*) FILTER (WHERE regexp_full_match(regexp_replace(division, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')) AS numeric_count,
  count(*) FILTER (WHERE division IS NOT NULL AND NOT regexp_full_match(regexp_replace(division, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')) AS text_count
FROM meet_entries
UNION ALL
SELECT 'weight_class_kg' AS column_name,
  count(*) FILTER (WHERE weight_class_kg IS NULL) AS null_count,
  count(*) FILTER (WHERE regexp_full_match(regexp_replace(weight_class_kg, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')) AS numeric_count,
  count(*) FILTER (WHERE weight_class_kg IS NOT NULL AND NOT regexp_full_match(regexp_replace(weight_class_kg, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')) AS text_count
FROM meet_entries
UNION ALL
SELECT 'equipment' AS column_name,
  count(*) FILTER (WHERE equipment IS NULL) AS null_count,
  count(*) FILTER (WHERE regexp_full_match(regexp_replace(equipment, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')) AS numeric_count,
  count(*) FILTER (WHERE equipment IS NOT NULL AND NOT regexp_full_match(regexp_replace(equipment, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')) AS text_count
FROM meet_entries
UNION ALL
SELECT 'event_type' AS column_name,
  count(*) FILTER (WHERE event_type IS NULL) AS null_count,
  count(*) FILTER (WHERE regexp_full_match(regexp_replace(event_type, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')) AS numeric_count,
  count(*) FILTER (WHERE event_type IS NOT NULL AND NOT regexp_full_match(regexp_replace(event_type, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')) AS text_count
FROM meet_entries
UNION ALL
SELECT 'sanctioned' AS column_name,
  count(*) FILTER (WHERE sanctioned IS NULL) AS null_count,
  count(*) FILTER (WHERE regexp_full_match(regexp_replace(sanctioned, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')) AS numeric_count,
  count(*) FILTER (WHERE sanctioned IS NOT NULL AND NOT regexp_full_match(regexp_replace(sanctioned, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')) AS text_count
FROM meet_entries)
