SELECT feed, landing_dt, file_path,
       count(*) AS n_lines,
       count(*) FILTER (well_formed AND rec_type = 'T') AS trade_lines,
       count(*) FILTER (well_formed AND rec_type = 'Q') AS quote_lines,
       count(*) FILTER (NOT well_formed) AS bad_lines,
       count(*) - count(DISTINCT line) AS repeated_lines,
       count(*) FILTER (well_formed AND trade_dt < landing_dt) AS late_lines,
       min(event_tm) FILTER (well_formed) AS first_event_tm,
       max(event_tm) FILTER (well_formed) AS last_event_tm
FROM {{parsed_lines}}
GROUP BY ALL
