-- The last value of each top-level key, for every distinct line that is one JSON object.
WITH objects AS MATERIALIZED (
    SELECT DISTINCT line
    FROM json_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
)
SELECT line,
       member.key,
       arg_max(member.type, member.id) AS type,
       arg_max_null(member.value ->> '$', member.id) AS text
FROM objects, json_each(objects.line) AS member
GROUP BY line, member.key
