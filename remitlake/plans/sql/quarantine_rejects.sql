SELECT dataset, delivery_date, object_key, line_no, reason, line_text
FROM checked_lines
WHERE reason IS NOT NULL
