SELECT c.day, k.country,
    coalesce(sum(size) FILTER (t.day > c.day - 7), 0) AS gross_7d,
    coalesce(sum(size) FILTER (t.day > c.day - 28), 0) AS gross_28d,
    coalesce(sum(size) FILTER (t.day >= date_trunc('month', c.day)), 0) AS gross_mtd,
    count(DISTINCT sender) FILTER (t.day = c.day) AS senders_1d,
    count(DISTINCT sender) FILTER (t.day > c.day - 7) AS senders_7d,
    count(DISTINCT sender) FILTER (t.day > c.day - 28) AS senders_28d
FROM calendar c
CROSS JOIN (SELECT DISTINCT country FROM dated) k
LEFT JOIN dated t ON t.country IS NOT DISTINCT FROM k.country AND t.day BETWEEN c.day - 30 AND c.day
GROUP BY c.day, k.country
