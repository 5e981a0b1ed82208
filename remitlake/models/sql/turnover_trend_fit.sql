WITH grid AS (
    SELECT currency_code, CAST(isodow(day) AS INTEGER) AS weekday,
        day - (SELECT min(day) FROM calendar) AS t, coalesce(sum(size), 0) AS gross
    FROM (FROM calendar, (SELECT DISTINCT currency_code FROM dated WHERE size > 0))
    LEFT JOIN dated USING (day, currency_code)
    WHERE (SELECT count(*) FROM calendar) >= 14
    GROUP BY currency_code, day
),
fit AS (
    SELECT currency_code, weekday,
        sum(regr_sxy(gross, t)) OVER w / sum(regr_sxx(gross, t)) OVER w AS slope,
        avg(gross) - slope * avg(t) AS level
    FROM grid
    GROUP BY currency_code, weekday
    WINDOW w AS (PARTITION BY currency_code)
)
SELECT DISTINCT currency_code, weekday, level, slope,
    sqrt(avg((gross - level - slope * t) ^ 2) OVER (PARTITION BY currency_code)) AS rmse
FROM fit JOIN grid USING (currency_code, weekday)
