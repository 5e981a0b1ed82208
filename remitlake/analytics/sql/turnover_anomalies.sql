WITH grid AS (
    SELECT day, country, coalesce(sum(size), 0) AS gross
    FROM (FROM calendar, (SELECT DISTINCT country FROM dated WHERE country IS NOT NULL))
    LEFT JOIN dated USING (day, country)
    GROUP BY ALL
)
SELECT a.day, a.country, a.gross, median(b.gross) AS baseline, mad(b.gross) AS spread,
    spread > 0 AND abs(a.gross - baseline) > 5 * spread AS is_anomaly
FROM grid a JOIN grid b ON a.country = b.country AND b.day BETWEEN a.day - 28 AND a.day - 1
GROUP BY a.day, a.country, a.gross
HAVING count(*) = 28
