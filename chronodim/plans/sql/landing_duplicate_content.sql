-- Selected first file versions whose data lines repeat an earlier file.
WITH sel AS (
    SELECT * FROM landing_lines WHERE regexp_full_match(file_path, '.*customer_.*\.csv')
),
firsts AS (
    SELECT s.* FROM sel s
    WHERE s.file_time = (SELECT min(file_time) FROM sel s2 WHERE s2.file_path = s.file_path)
),
c AS (
    SELECT file_path, file_time,
           string_agg(regexp_replace(line, '\r$', ''), chr(10) ORDER BY line_no) AS content, count(*) AS n
    FROM firsts WHERE line_no <> 1 GROUP BY 1, 2
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY content ORDER BY file_time, file_path) AS rn,
           first_value(file_path) OVER (PARTITION BY content ORDER BY file_time, file_path) AS original_path,
           first_value(file_time) OVER (PARTITION BY content ORDER BY file_time, file_path) AS original_time
    FROM c WHERE n > 0
)
SELECT file_path, file_time, original_path, original_time FROM r WHERE rn > 1
