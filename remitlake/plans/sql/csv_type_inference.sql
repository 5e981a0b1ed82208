WITH fields AS (
    SELECT *, unnest(range(1, 10)) AS ordinal FROM records WHERE dataset = 'transactions'
),
kinds AS (
    SELECT *, f[ordinal] AS field,
        CASE
            WHEN line_no = 1 OR len(f) IS DISTINCT FROM 9 THEN NULL
            WHEN field IS NULL THEN 'empty'
            WHEN regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL
                THEN 'whole'
            WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(field AS DOUBLE)) THEN 'decimal'
            ELSE 'other'
        END AS kind
    FROM fields
),
counts AS (
    SELECT delivery_date, object_key, CAST(ordinal AS INTEGER) AS ordinal,
        max(field) FILTER (line_no = 1) AS column_name,
        count(*) FILTER (kind = 'empty') AS empty_fields,
        count(*) FILTER (kind = 'whole') AS whole_fields,
        count(*) FILTER (kind = 'decimal') AS decimal_fields,
        count(*) FILTER (kind = 'other') AS other_fields
    FROM kinds
    GROUP BY ALL
)
SELECT *,
    CASE WHEN other_fields > 0 OR whole_fields + decimal_fields = 0 THEN 'string'
        WHEN decimal_fields > 0 THEN 'double' ELSE 'bigint' END AS inferred_type,
    if(ordinal IN (2, 3, 4), 'string', inferred_type) AS read_type
FROM counts
