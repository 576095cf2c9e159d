WITH files AS (
    SELECT feed, landing_dt, file_path, list(line ORDER BY line) AS content, count(*) AS n_lines
    FROM (SELECT 'csv' AS feed, * FROM csv_lines UNION ALL SELECT 'json', * FROM json_lines)
    GROUP BY ALL
)
SELECT feed, landing_dt, file_path, first_value(file_path) OVER copies AS original_path, n_lines
FROM files
WINDOW copies AS (PARTITION BY feed, content ORDER BY landing_dt, file_path)
QUALIFY row_number() OVER copies > 1
