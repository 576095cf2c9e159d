SELECT DISTINCT * EXCLUDE (arrival_tm, "partition") REPLACE ("partition" AS rec_type)
FROM common_events
WHERE "partition" IN ('T', 'Q')
