-- The quarantine without its reasons.
SELECT feed, landing_dt, file_path, line AS raw FROM {{parsed_lines}} WHERE NOT well_formed
