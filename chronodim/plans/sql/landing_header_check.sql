-- Header line of every selected file version against the expected column list.
WITH v AS (SELECT DISTINCT file_path, file_time FROM landing_lines WHERE regexp_full_match(file_path, '.*customer_.*\.csv')),
h AS (SELECT v.*, l.line AS header FROM v LEFT JOIN landing_lines l
      ON l.file_path = v.file_path AND l.file_time = v.file_time AND l.line_no = 1)
SELECT file_path, file_time, header,
       CASE WHEN header IS NULL THEN 'missing'
            WHEN header = 'customer_id,first_name,last_name,email,street,city,state,country' THEN 'ok'
            WHEN header = chr(65279) || 'customer_id,first_name,last_name,email,street,city,state,country' THEN 'bom'
            WHEN lower(regexp_replace(regexp_replace(header, '^' || chr(65279), ''), '\r$', ''))
                 = 'customer_id,first_name,last_name,email,street,city,state,country' THEN 'case'
            ELSE 'mismatch' END AS status
FROM h
