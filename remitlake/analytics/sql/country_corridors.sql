WITH homes AS (
    SELECT sender AS receiver, country AS country_to
    FROM valid
    WHERE country IS NOT NULL
    GROUP BY sender, country
    QUALIFY row_number() OVER (PARTITION BY sender ORDER BY count(*) DESC, country) = 1
)
SELECT month, country AS country_from, country_to, count(*) AS row_count,
    count(DISTINCT sender) AS senders, sum(size) AS gross
FROM dated LEFT JOIN homes USING (receiver)
GROUP BY ALL
