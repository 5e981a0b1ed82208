SELECT role, account, count(*) AS estimated_rows, (SELECT count(*) FROM valid) AS total_rows
FROM (UNPIVOT (SELECT sender, receiver FROM valid) ON sender, receiver INTO NAME role VALUE account)
GROUP BY role, account
HAVING count(*) * 500 >= (SELECT count(*) FROM valid)
