-- PASS or FAIL for every stored run, with the failed check codes in check order.
WITH pk AS (
    SELECT run_id, country_name, count(*) AS n,
           count(*) FILTER (WHERE country_name IS NULL OR country_name = '' OR (iso_alpha2 IS NULL AND iso_alpha3 IS NULL)) AS no_key,
           count(*) FILTER (WHERE country_name IS NULL) AS miss_country_name,
           count(*) FILTER (WHERE iso_alpha2 IS NULL) AS miss_iso_alpha2,
           count(*) FILTER (WHERE iso_alpha3 IS NULL) AS miss_iso_alpha3,
           count(*) FILTER (WHERE gdp IS NULL OR isnan(gdp)) AS miss_gdp,
           count(*) FILTER (WHERE population IS NULL OR isnan(population)) AS miss_population,
           count(*) FILTER (WHERE year IS NULL) AS miss_year,
           count(*) FILTER (WHERE life_expectancy IS NULL OR isnan(life_expectancy)) AS miss_life_expectancy,
           count(*) FILTER (WHERE NOT isnan(gdp) AND gdp < 0) AS bad_gdp,
           count(*) FILTER (WHERE NOT isnan(population) AND population < 0) AS bad_population,
           count(*) FILTER (WHERE NOT isnan(life_expectancy) AND (life_expectancy < 0 OR life_expectancy > 120)) AS bad_life_expectancy,
           count(*) FILTER (WHERE year < 1900 OR year > 2100) AS bad_year
    FROM published_output GROUP BY run_id, country_name
),
t AS (
    SELECT run_id, sum(n) AS n, count(*) AS keys, sum(no_key) AS no_key,
           sum(miss_country_name) AS miss_country_name, sum(miss_iso_alpha2) AS miss_iso_alpha2, sum(miss_iso_alpha3) AS miss_iso_alpha3,
           sum(miss_gdp) AS miss_gdp, sum(miss_population) AS miss_population, sum(miss_year) AS miss_year,
           sum(miss_life_expectancy) AS miss_life_expectancy,
           sum(bad_gdp) AS bad_gdp, sum(bad_population) AS bad_population, sum(bad_life_expectancy) AS bad_life_expectancy, sum(bad_year) AS bad_year
    FROM pk GROUP BY run_id
),
checks AS (
    SELECT run_id, 1 AS position, 'NON_EMPTY' AS code, n >= 1 AS passed, CAST(n AS DOUBLE) AS actual, 1.0 AS "limit" FROM t
    UNION ALL SELECT run_id, 2, 'REQUIRED_COLUMNS', true, NULL, NULL FROM t
    UNION ALL SELECT run_id, 3, 'COUNTRY_KEY', round(no_key * 100.0 / n, 2) <= 10, round(no_key * 100.0 / n, 2), 10.0 FROM t
    UNION ALL SELECT run_id, 4, 'NO_DUPLICATES', (n - keys) * 100.0 / n <= 5, CAST(n - keys AS DOUBLE), 5.0 FROM t
    UNION ALL SELECT run_id, 5, 'MISSING_COUNTRY_NAME', round(miss_country_name * 100.0 / n, 2) <= 30, round(miss_country_name * 100.0 / n, 2), 30.0 FROM t
    UNION ALL SELECT run_id, 6, 'MISSING_ISO_ALPHA2', round(miss_iso_alpha2 * 100.0 / n, 2) <= 30, round(miss_iso_alpha2 * 100.0 / n, 2), 30.0 FROM t
    UNION ALL SELECT run_id, 7, 'MISSING_ISO_ALPHA3', round(miss_iso_alpha3 * 100.0 / n, 2) <= 30, round(miss_iso_alpha3 * 100.0 / n, 2), 30.0 FROM t
    UNION ALL SELECT run_id, 8, 'MISSING_GDP', round(miss_gdp * 100.0 / n, 2) <= 30, round(miss_gdp * 100.0 / n, 2), 30.0 FROM t
    UNION ALL SELECT run_id, 9, 'MISSING_POPULATION', round(miss_population * 100.0 / n, 2) <= 30, round(miss_population * 100.0 / n, 2), 30.0 FROM t
    UNION ALL SELECT run_id, 10, 'MISSING_YEAR', round(miss_year * 100.0 / n, 2) <= 30, round(miss_year * 100.0 / n, 2), 30.0 FROM t
    UNION ALL SELECT run_id, 11, 'MISSING_LIFE_EXPECTANCY', round(miss_life_expectancy * 100.0 / n, 2) <= 30, round(miss_life_expectancy * 100.0 / n, 2), 30.0 FROM t
    UNION ALL SELECT run_id, 12, 'DTYPE_GDP', true, NULL, NULL FROM t
    UNION ALL SELECT run_id, 13, 'DTYPE_POPULATION', true, NULL, NULL FROM t
    UNION ALL SELECT run_id, 14, 'DTYPE_YEAR', true, NULL, NULL FROM t
    UNION ALL SELECT run_id, 15, 'DTYPE_LIFE_EXPECTANCY', true, NULL, NULL FROM t
    UNION ALL SELECT run_id, 16, 'RANGE_GDP', bad_gdp = 0, CAST(bad_gdp AS DOUBLE), 0.0 FROM t
    UNION ALL SELECT run_id, 17, 'RANGE_POPULATION', bad_population = 0, CAST(bad_population AS DOUBLE), 0.0 FROM t
    UNION ALL SELECT run_id, 18, 'RANGE_LIFE_EXPECTANCY', bad_life_expectancy = 0, CAST(bad_life_expectancy AS DOUBLE), 0.0 FROM t
    UNION ALL SELECT run_id, 19, 'RANGE_YEAR', bad_year = 0, CAST(bad_year AS DOUBLE), 0.0 FROM t
),
published AS (SELECT run_id, max(published_at) AS published_at FROM published_output GROUP BY run_id)
SELECT c.run_id, p.published_at, CASE WHEN bool_and(passed) THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(count(*) FILTER (WHERE passed) AS INTEGER) AS checks_passed, CAST(count(*) FILTER (WHERE NOT passed) AS INTEGER) AS checks_failed,
       coalesce(list(code ORDER BY position) FILTER (WHERE NOT passed), []) AS failed_codes
FROM checks c JOIN published p USING (run_id) GROUP BY c.run_id, p.published_at
