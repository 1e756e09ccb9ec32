-- NO_DUPLICATES per stored run: surplus rows of repeated keys (NULL one value), at most 5%.
WITH r AS (
    SELECT run_id, count(*) AS n,
           count(DISTINCT country_name) + max(CASE WHEN country_name IS NULL THEN 1 ELSE 0 END) AS keys
    FROM published_output GROUP BY run_id
)
SELECT run_id, 'NO_DUPLICATES' AS code, (n - keys) * 100.0 / n <= 5 AS passed, CAST(n - keys AS DOUBLE) AS actual,
       (n - keys) * 100.0 / n AS percentage, 5.0 AS "limit"
FROM r
