-- NON_EMPTY per stored run.
SELECT run_id, 'NON_EMPTY' AS code, count(*) >= 1 AS passed, CAST(count(*) AS DOUBLE) AS actual, 1.0 AS "limit"
FROM published_output GROUP BY run_id
