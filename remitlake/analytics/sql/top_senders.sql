SELECT month, country,
    CAST(row_number() OVER (
        PARTITION BY month, country ORDER BY round(sum(size), 2) DESC, sender) AS INTEGER) AS place,
    sender, sum(size) AS gross, count(*) AS row_count
FROM dated
WHERE size IS NOT NULL
GROUP BY month, country, sender
QUALIFY place <= 10
