WITH versions AS (
    SELECT * FROM {{lake_versions}}
    UNION ALL BY NAME
    SELECT * FROM {{stored_records}}
)
SELECT * FROM {{accepted_versions}}
