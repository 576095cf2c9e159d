SELECT * FROM {{eod_load}}
