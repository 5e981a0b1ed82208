WITH members AS (SELECT *, min(week) OVER (PARTITION BY sender) AS cohort_week FROM dated),
cohorts AS (SELECT cohort_week, count(DISTINCT sender) AS cohort_size FROM members GROUP BY ALL),
grid AS (
    SELECT *, CAST(unnest(generate_series(0, ((SELECT max(week) FROM dated) - cohort_week) // 7))
        AS INTEGER) AS weeks_since
    FROM cohorts
)
SELECT g.cohort_week, weeks_since, cohort_size, count(DISTINCT sender) AS active_senders,
    active_senders / cohort_size AS retention, coalesce(sum(size), 0) AS gross
FROM grid g LEFT JOIN members m
    ON m.cohort_week = g.cohort_week AND m.week = g.cohort_week + 7 * weeks_since
GROUP BY g.cohort_week, weeks_since, cohort_size
