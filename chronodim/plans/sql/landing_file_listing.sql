-- Every file version with size and whether the customer load selects it.
SELECT file_path, file_time, regexp_extract(file_path, '[^/]*$') AS file_name, count(*)::BIGINT AS line_count,
       sum(octet_length(encode(line)) + 1)::BIGINT AS byte_length,
       regexp_full_match(file_path, '.*customer_.*\.csv') AS selected
FROM landing_lines GROUP BY file_path, file_time
