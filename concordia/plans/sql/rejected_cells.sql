-- Every metric cell that cleaning turned to NULL, with its raw value and the reason.
WITH tokens(t) AS (
    VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'), ('1.#IND'),
           ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')
),
cells AS (
    SELECT 'econ_export' AS source_dataset, 'gdp' AS field, row_index, CAST(NULL AS VARCHAR) AS raw_text,
           CASE WHEN NOT isnan(gdp_2023) THEN gdp_2023 END AS number, 0.0 AS lo, CAST(NULL AS DOUBLE) AS hi FROM econ_export
    UNION ALL SELECT 'econ_export', 'population', row_index, NULL, CASE WHEN NOT isnan(population_mn) THEN population_mn END, 0.0, NULL FROM econ_export
    UNION ALL SELECT 'health_survey', 'life_expectancy', row_index, CASE WHEN life_expectancy_text IN (SELECT t FROM tokens) THEN NULL ELSE life_expectancy_text END, TRY_CAST(nullif(regexp_extract(CASE WHEN life_expectancy_text IN (SELECT t FROM tokens) THEN NULL ELSE life_expectancy_text END, '[-+]?[0-9]*\.[0-9]+|[0-9]+', 0), '') AS DOUBLE), 0.0, 120.0 FROM health_survey
    UNION ALL SELECT 'registry_feed', 'gdp', row_index, CASE WHEN gdp_usd IN (SELECT t FROM tokens) THEN NULL ELSE gdp_usd END, TRY_CAST(nullif(regexp_extract(CASE WHEN gdp_usd IN (SELECT t FROM tokens) THEN NULL ELSE gdp_usd END, '[-+]?[0-9]*\.[0-9]+|[0-9]+', 0), '') AS DOUBLE), 0.0, NULL FROM registry_feed
    UNION ALL SELECT 'registry_feed', 'population', row_index, CASE WHEN pop IN (SELECT t FROM tokens) THEN NULL ELSE pop END, TRY_CAST(nullif(regexp_extract(CASE WHEN pop IN (SELECT t FROM tokens) THEN NULL ELSE pop END, '[-+]?[0-9]*\.[0-9]+|[0-9]+', 0), '') AS DOUBLE), 0.0, NULL FROM registry_feed
    UNION ALL SELECT 'registry_feed', 'life_expectancy', row_index, NULL, CASE WHEN NOT isnan(life_exp) THEN life_exp END, 0.0, 120.0 FROM registry_feed
),
events AS (
    SELECT *, CASE WHEN raw_text IS NOT NULL AND number IS NULL THEN 'CONVERSION_ERROR'
                   WHEN number < lo OR number > hi THEN 'RANGE_VIOLATION' END AS kind
    FROM cells
)
SELECT source_dataset, field, row_index, kind,
       CASE WHEN source_dataset = 'health_survey' AND field = 'life_expectancy' THEN (SELECT life_expectancy_text FROM health_survey s WHERE s.row_index = events.row_index)
            WHEN source_dataset = 'registry_feed' AND field = 'gdp' THEN (SELECT gdp_usd FROM registry_feed s WHERE s.row_index = events.row_index)
            WHEN source_dataset = 'registry_feed' AND field = 'population' THEN (SELECT pop FROM registry_feed s WHERE s.row_index = events.row_index) END AS raw_text,
       number AS raw_number
FROM events WHERE kind IS NOT NULL
