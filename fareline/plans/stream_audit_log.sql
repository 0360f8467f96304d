-- One audit line per enriched record.
SELECT DISTINCT seq, 'main record ' || coalesce(key, 'null') || '->' || coalesce(value, 'null') AS line
FROM enriched_topic
