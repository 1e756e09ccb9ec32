-- RANGE_<COLUMN> per stored run: values outside the inclusive bounds.
WITH r AS (
    SELECT run_id, 'RANGE_GDP' AS code, CAST(count(*) FILTER (WHERE CASE WHEN NOT isnan(CAST(gdp AS DOUBLE)) THEN CAST(gdp AS DOUBLE) END < 0) AS DOUBLE) AS actual FROM published_output GROUP BY run_id
    UNION ALL SELECT run_id, 'RANGE_POPULATION' AS code, CAST(count(*) FILTER (WHERE CASE WHEN NOT isnan(CAST(population AS DOUBLE)) THEN CAST(population AS DOUBLE) END < 0) AS DOUBLE) AS actual FROM published_output GROUP BY run_id
    UNION ALL SELECT run_id, 'RANGE_LIFE_EXPECTANCY' AS code, CAST(count(*) FILTER (WHERE CASE WHEN NOT isnan(CAST(life_expectancy AS DOUBLE)) THEN CAST(life_expectancy AS DOUBLE) END < 0 OR CASE WHEN NOT isnan(CAST(life_expectancy AS DOUBLE)) THEN CAST(life_expectancy AS DOUBLE) END > 120) AS DOUBLE) AS actual FROM published_output GROUP BY run_id
    UNION ALL SELECT run_id, 'RANGE_YEAR' AS code, CAST(count(*) FILTER (WHERE CASE WHEN NOT isnan(CAST(year AS DOUBLE)) THEN CAST(year AS DOUBLE) END < 1900 OR CASE WHEN NOT isnan(CAST(year AS DOUBLE)) THEN CAST(year AS DOUBLE) END > 2100) AS DOUBLE) AS actual FROM published_output GROUP BY run_id
)
SELECT run_id, code, actual = 0 AS passed, actual FROM r
