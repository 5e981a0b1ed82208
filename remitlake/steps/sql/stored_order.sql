SELECT day, count(*) AS row_count, CAST(0 AS BIGINT) AS misplaced_rows FROM staged GROUP BY day
