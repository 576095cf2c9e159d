WITH versions AS {{lake_versions}}
SELECT * FROM {{accepted_versions}}
