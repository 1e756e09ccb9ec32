-- COUNTRY_KEY per stored run: share of rows without a usable key, at most 10%.
WITH r AS (
    SELECT run_id, count(*) AS n,
           count(*) FILTER (WHERE country_name IS NULL OR country_name = '' OR (iso_alpha2 IS NULL AND iso_alpha3 IS NULL)) AS bad,
           count(*) FILTER (WHERE country_name IS NULL) AS null_keys
    FROM published_output GROUP BY run_id
)
SELECT run_id, 'COUNTRY_KEY' AS code, round(bad * 100.0 / n, 2) <= 10 AS passed, round(bad * 100.0 / n, 2) AS actual,
       10.0 AS "limit", null_keys
FROM r
