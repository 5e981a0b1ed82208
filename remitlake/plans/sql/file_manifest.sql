SELECT
    concat_ws('/', dataset, delivery_date, object_key) AS path,
    CAST(sum(strlen(line_text) + 1) AS BIGINT) AS size_bytes,
    count(*) AS line_count
FROM file_lines
GROUP BY ALL
