-- MISSING_<COLUMN> per stored run and canonical column: NULL or NaN share, at most 30%.
WITH m AS (
    SELECT run_id, 'MISSING_COUNTRY_NAME' AS code, round(count(*) FILTER (WHERE country_name IS NULL) * 100.0 / count(*), 2) AS actual FROM published_output GROUP BY run_id
    UNION ALL SELECT run_id, 'MISSING_ISO_ALPHA2' AS code, round(count(*) FILTER (WHERE iso_alpha2 IS NULL) * 100.0 / count(*), 2) AS actual FROM published_output GROUP BY run_id
    UNION ALL SELECT run_id, 'MISSING_ISO_ALPHA3' AS code, round(count(*) FILTER (WHERE iso_alpha3 IS NULL) * 100.0 / count(*), 2) AS actual FROM published_output GROUP BY run_id
    UNION ALL SELECT run_id, 'MISSING_GDP' AS code, round(count(*) FILTER (WHERE gdp IS NULL OR isnan(gdp)) * 100.0 / count(*), 2) AS actual FROM published_output GROUP BY run_id
    UNION ALL SELECT run_id, 'MISSING_POPULATION' AS code, round(count(*) FILTER (WHERE population IS NULL OR isnan(population)) * 100.0 / count(*), 2) AS actual FROM published_output GROUP BY run_id
    UNION ALL SELECT run_id, 'MISSING_YEAR' AS code, round(count(*) FILTER (WHERE year IS NULL) * 100.0 / count(*), 2) AS actual FROM published_output GROUP BY run_id
    UNION ALL SELECT run_id, 'MISSING_LIFE_EXPECTANCY' AS code, round(count(*) FILTER (WHERE life_expectancy IS NULL OR isnan(life_expectancy)) * 100.0 / count(*), 2) AS actual FROM published_output GROUP BY run_id
)
SELECT run_id, code, actual <= 30 AS passed, actual, 30.0 AS "limit" FROM m
