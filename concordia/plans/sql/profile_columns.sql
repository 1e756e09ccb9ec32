-- Per raw column of every source: missing and distinct counts, numeric minimum, maximum and mean.
WITH tokens(t) AS (
    VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'), ('1.#IND'),
           ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')
),
p AS (
    SELECT 'econ_export' AS source_dataset, 'country_label' AS column_name, 'string' AS data_type, count(*) AS rows,
           count(*) FILTER (WHERE (country_label IS NULL OR country_label IN (SELECT t FROM tokens))) AS missing_count,
           count(DISTINCT CASE WHEN NOT (country_label IS NULL OR country_label IN (SELECT t FROM tokens)) THEN country_label END) AS distinct_values,
           min(CASE WHEN NOT (country_label IS NULL OR country_label IN (SELECT t FROM tokens)) AND regexp_full_match(country_label, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(country_label) AS DOUBLE) END) AS min, max(CASE WHEN NOT (country_label IS NULL OR country_label IN (SELECT t FROM tokens)) AND regexp_full_match(country_label, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(country_label) AS DOUBLE) END) AS max, avg(CASE WHEN NOT (country_label IS NULL OR country_label IN (SELECT t FROM tokens)) AND regexp_full_match(country_label, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(country_label) AS DOUBLE) END) AS mean
    FROM econ_export
    UNION ALL SELECT 'econ_export' AS source_dataset, 'gdp_2023' AS column_name, 'double' AS data_type, count(*) AS rows,
           count(*) FILTER (WHERE (gdp_2023 IS NULL OR isnan(gdp_2023))) AS missing_count,
           count(DISTINCT CASE WHEN NOT (gdp_2023 IS NULL OR isnan(gdp_2023)) THEN CAST(gdp_2023 + 0.0 AS VARCHAR) END) AS distinct_values,
           min(CASE WHEN NOT isnan(gdp_2023) THEN gdp_2023 END) AS min, max(CASE WHEN NOT isnan(gdp_2023) THEN gdp_2023 END) AS max, avg(CASE WHEN NOT isnan(gdp_2023) THEN gdp_2023 END) AS mean
    FROM econ_export
    UNION ALL SELECT 'econ_export' AS source_dataset, 'population_mn' AS column_name, 'double' AS data_type, count(*) AS rows,
           count(*) FILTER (WHERE (population_mn IS NULL OR isnan(population_mn))) AS missing_count,
           count(DISTINCT CASE WHEN NOT (population_mn IS NULL OR isnan(population_mn)) THEN CAST(population_mn + 0.0 AS VARCHAR) END) AS distinct_values,
           min(CASE WHEN NOT isnan(population_mn) THEN population_mn END) AS min, max(CASE WHEN NOT isnan(population_mn) THEN population_mn END) AS max, avg(CASE WHEN NOT isnan(population_mn) THEN population_mn END) AS mean
    FROM econ_export
    UNION ALL SELECT 'econ_export' AS source_dataset, 'series_code' AS column_name, 'string' AS data_type, count(*) AS rows,
           count(*) FILTER (WHERE (series_code IS NULL OR series_code IN (SELECT t FROM tokens))) AS missing_count,
           count(DISTINCT CASE WHEN NOT (series_code IS NULL OR series_code IN (SELECT t FROM tokens)) THEN series_code END) AS distinct_values,
           min(CASE WHEN NOT (series_code IS NULL OR series_code IN (SELECT t FROM tokens)) AND regexp_full_match(series_code, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(series_code) AS DOUBLE) END) AS min, max(CASE WHEN NOT (series_code IS NULL OR series_code IN (SELECT t FROM tokens)) AND regexp_full_match(series_code, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(series_code) AS DOUBLE) END) AS max, avg(CASE WHEN NOT (series_code IS NULL OR series_code IN (SELECT t FROM tokens)) AND regexp_full_match(series_code, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(series_code) AS DOUBLE) END) AS mean
    FROM econ_export
    UNION ALL SELECT 'econ_export' AS source_dataset, 'region_note' AS column_name, 'string' AS data_type, count(*) AS rows,
           count(*) FILTER (WHERE (region_note IS NULL OR region_note IN (SELECT t FROM tokens))) AS missing_count,
           count(DISTINCT CASE WHEN NOT (region_note IS NULL OR region_note IN (SELECT t FROM tokens)) THEN region_note END) AS distinct_values,
           min(CASE WHEN NOT (region_note IS NULL OR region_note IN (SELECT t FROM tokens)) AND regexp_full_match(region_note, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(region_note) AS DOUBLE) END) AS min, max(CASE WHEN NOT (region_note IS NULL OR region_note IN (SELECT t FROM tokens)) AND regexp_full_match(region_note, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(region_note) AS DOUBLE) END) AS max, avg(CASE WHEN NOT (region_note IS NULL OR region_note IN (SELECT t FROM tokens)) AND regexp_full_match(region_note, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(region_note) AS DOUBLE) END) AS mean
    FROM econ_export
    UNION ALL SELECT 'econ_export' AS source_dataset, 'last_updated' AS column_name, 'timestamp' AS data_type, count(*) AS rows,
           count(*) FILTER (WHERE (last_updated IS NULL)) AS missing_count,
           count(DISTINCT CASE WHEN NOT (last_updated IS NULL) THEN CAST(last_updated AS VARCHAR) END) AS distinct_values,
           min(CAST(NULL AS DOUBLE)) AS min, max(CAST(NULL AS DOUBLE)) AS max, avg(CAST(NULL AS DOUBLE)) AS mean
    FROM econ_export
    UNION ALL SELECT 'health_survey' AS source_dataset, 'nation' AS column_name, 'string' AS data_type, count(*) AS rows,
           count(*) FILTER (WHERE (nation IS NULL OR nation IN (SELECT t FROM tokens))) AS missing_count,
           count(DISTINCT CASE WHEN NOT (nation IS NULL OR nation IN (SELECT t FROM tokens)) THEN nation END) AS distinct_values,
           min(CASE WHEN NOT (nation IS NULL OR nation IN (SELECT t FROM tokens)) AND regexp_full_match(nation, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(nation) AS DOUBLE) END) AS min, max(CASE WHEN NOT (nation IS NULL OR nation IN (SELECT t FROM tokens)) AND regexp_full_match(nation, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(nation) AS DOUBLE) END) AS max, avg(CASE WHEN NOT (nation IS NULL OR nation IN (SELECT t FROM tokens)) AND regexp_full_match(nation, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(nation) AS DOUBLE) END) AS mean
    FROM health_survey
    UNION ALL SELECT 'health_survey' AS source_dataset, 'year_text' AS column_name, 'string' AS data_type, count(*) AS rows,
           count(*) FILTER (WHERE (year_text IS NULL OR year_text IN (SELECT t FROM tokens))) AS missing_count,
           count(DISTINCT CASE WHEN NOT (year_text IS NULL OR year_text IN (SELECT t FROM tokens)) THEN year_text END) AS distinct_values,
           min(CASE WHEN NOT (year_text IS NULL OR year_text IN (SELECT t FROM tokens)) AND regexp_full_match(year_text, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(year_text) AS DOUBLE) END) AS min, max(CASE WHEN NOT (year_text IS NULL OR year_text IN (SELECT t FROM tokens)) AND regexp_full_match(year_text, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(year_text) AS DOUBLE) END) AS max, avg(CASE WHEN NOT (year_text IS NULL OR year_text IN (SELECT t FROM tokens)) AND regexp_full_match(year_text, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(year_text) AS DOUBLE) END) AS mean
    FROM health_survey
    UNION ALL SELECT 'health_survey' AS source_dataset, 'life_expectancy_text' AS column_name, 'string' AS data_type, count(*) AS rows,
           count(*) FILTER (WHERE (life_expectancy_text IS NULL OR life_expectancy_text IN (SELECT t FROM tokens))) AS missing_count,
           count(DISTINCT CASE WHEN NOT (life_expectancy_text IS NULL OR life_expectancy_text IN (SELECT t FROM tokens)) THEN life_expectancy_text END) AS distinct_values,
           min(CASE WHEN NOT (life_expectancy_text IS NULL OR life_expectancy_text IN (SELECT t FROM tokens)) AND regexp_full_match(life_expectancy_text, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(life_expectancy_text) AS DOUBLE) END) AS min, max(CASE WHEN NOT (life_expectancy_text IS NULL OR life_expectancy_text IN (SELECT t FROM tokens)) AND regexp_full_match(life_expectancy_text, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(life_expectancy_text) AS DOUBLE) END) AS max, avg(CASE WHEN NOT (life_expectancy_text IS NULL OR life_expectancy_text IN (SELECT t FROM tokens)) AND regexp_full_match(life_expectancy_text, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(life_expectancy_text) AS DOUBLE) END) AS mean
    FROM health_survey
    UNION ALL SELECT 'health_survey' AS source_dataset, 'survey_wave' AS column_name, 'string' AS data_type, count(*) AS rows,
           count(*) FILTER (WHERE (survey_wave IS NULL OR survey_wave IN (SELECT t FROM tokens))) AS missing_count,
           count(DISTINCT CASE WHEN NOT (survey_wave IS NULL OR survey_wave IN (SELECT t FROM tokens)) THEN survey_wave END) AS distinct_values,
           min(CASE WHEN NOT (survey_wave IS NULL OR survey_wave IN (SELECT t FROM tokens)) AND regexp_full_match(survey_wave, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(survey_wave) AS DOUBLE) END) AS min, max(CASE WHEN NOT (survey_wave IS NULL OR survey_wave IN (SELECT t FROM tokens)) AND regexp_full_match(survey_wave, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(survey_wave) AS DOUBLE) END) AS max, avg(CASE WHEN NOT (survey_wave IS NULL OR survey_wave IN (SELECT t FROM tokens)) AND regexp_full_match(survey_wave, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(survey_wave) AS DOUBLE) END) AS mean
    FROM health_survey
    UNION ALL SELECT 'health_survey' AS source_dataset, 'comment_text' AS column_name, 'string' AS data_type, count(*) AS rows,
           count(*) FILTER (WHERE (comment_text IS NULL OR comment_text IN (SELECT t FROM tokens))) AS missing_count,
           count(DISTINCT CASE WHEN NOT (comment_text IS NULL OR comment_text IN (SELECT t FROM tokens)) THEN comment_text END) AS distinct_values,
           min(CASE WHEN NOT (comment_text IS NULL OR comment_text IN (SELECT t FROM tokens)) AND regexp_full_match(comment_text, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(comment_text) AS DOUBLE) END) AS min, max(CASE WHEN NOT (comment_text IS NULL OR comment_text IN (SELECT t FROM tokens)) AND regexp_full_match(comment_text, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(comment_text) AS DOUBLE) END) AS max, avg(CASE WHEN NOT (comment_text IS NULL OR comment_text IN (SELECT t FROM tokens)) AND regexp_full_match(comment_text, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(comment_text) AS DOUBLE) END) AS mean
    FROM health_survey
    UNION ALL SELECT 'registry_feed' AS source_dataset, 'country' AS column_name, 'string' AS data_type, count(*) AS rows,
           count(*) FILTER (WHERE (country IS NULL OR country IN (SELECT t FROM tokens))) AS missing_count,
           count(DISTINCT CASE WHEN NOT (country IS NULL OR country IN (SELECT t FROM tokens)) THEN country END) AS distinct_values,
           min(CASE WHEN NOT (country IS NULL OR country IN (SELECT t FROM tokens)) AND regexp_full_match(country, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(country) AS DOUBLE) END) AS min, max(CASE WHEN NOT (country IS NULL OR country IN (SELECT t FROM tokens)) AND regexp_full_match(country, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(country) AS DOUBLE) END) AS max, avg(CASE WHEN NOT (country IS NULL OR country IN (SELECT t FROM tokens)) AND regexp_full_match(country, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(country) AS DOUBLE) END) AS mean
    FROM registry_feed
    UNION ALL SELECT 'registry_feed' AS source_dataset, 'gdp_usd' AS column_name, 'string' AS data_type, count(*) AS rows,
           count(*) FILTER (WHERE (gdp_usd IS NULL OR gdp_usd IN (SELECT t FROM tokens))) AS missing_count,
           count(DISTINCT CASE WHEN NOT (gdp_usd IS NULL OR gdp_usd IN (SELECT t FROM tokens)) THEN gdp_usd END) AS distinct_values,
           min(CASE WHEN NOT (gdp_usd IS NULL OR gdp_usd IN (SELECT t FROM tokens)) AND regexp_full_match(gdp_usd, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(gdp_usd) AS DOUBLE) END) AS min, max(CASE WHEN NOT (gdp_usd IS NULL OR gdp_usd IN (SELECT t FROM tokens)) AND regexp_full_match(gdp_usd, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(gdp_usd) AS DOUBLE) END) AS max, avg(CASE WHEN NOT (gdp_usd IS NULL OR gdp_usd IN (SELECT t FROM tokens)) AND regexp_full_match(gdp_usd, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(gdp_usd) AS DOUBLE) END) AS mean
    FROM registry_feed
    UNION ALL SELECT 'registry_feed' AS source_dataset, 'pop' AS column_name, 'string' AS data_type, count(*) AS rows,
           count(*) FILTER (WHERE (pop IS NULL OR pop IN (SELECT t FROM tokens))) AS missing_count,
           count(DISTINCT CASE WHEN NOT (pop IS NULL OR pop IN (SELECT t FROM tokens)) THEN pop END) AS distinct_values,
           min(CASE WHEN NOT (pop IS NULL OR pop IN (SELECT t FROM tokens)) AND regexp_full_match(pop, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(pop) AS DOUBLE) END) AS min, max(CASE WHEN NOT (pop IS NULL OR pop IN (SELECT t FROM tokens)) AND regexp_full_match(pop, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(pop) AS DOUBLE) END) AS max, avg(CASE WHEN NOT (pop IS NULL OR pop IN (SELECT t FROM tokens)) AND regexp_full_match(pop, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(pop) AS DOUBLE) END) AS mean
    FROM registry_feed
    UNION ALL SELECT 'registry_feed' AS source_dataset, 'report_year' AS column_name, 'bigint' AS data_type, count(*) AS rows,
           count(*) FILTER (WHERE (report_year IS NULL)) AS missing_count,
           count(DISTINCT CASE WHEN NOT (report_year IS NULL) THEN CAST(report_year AS VARCHAR) END) AS distinct_values,
           min(CAST(report_year AS DOUBLE)) AS min, max(CAST(report_year AS DOUBLE)) AS max, avg(CAST(report_year AS DOUBLE)) AS mean
    FROM registry_feed
    UNION ALL SELECT 'registry_feed' AS source_dataset, 'life_exp' AS column_name, 'double' AS data_type, count(*) AS rows,
           count(*) FILTER (WHERE (life_exp IS NULL OR isnan(life_exp))) AS missing_count,
           count(DISTINCT CASE WHEN NOT (life_exp IS NULL OR isnan(life_exp)) THEN CAST(life_exp + 0.0 AS VARCHAR) END) AS distinct_values,
           min(CASE WHEN NOT isnan(life_exp) THEN life_exp END) AS min, max(CASE WHEN NOT isnan(life_exp) THEN life_exp END) AS max, avg(CASE WHEN NOT isnan(life_exp) THEN life_exp END) AS mean
    FROM registry_feed
    UNION ALL SELECT 'registry_feed' AS source_dataset, 'trade_destination' AS column_name, 'string' AS data_type, count(*) AS rows,
           count(*) FILTER (WHERE (trade_destination IS NULL OR trade_destination IN (SELECT t FROM tokens))) AS missing_count,
           count(DISTINCT CASE WHEN NOT (trade_destination IS NULL OR trade_destination IN (SELECT t FROM tokens)) THEN trade_destination END) AS distinct_values,
           min(CASE WHEN NOT (trade_destination IS NULL OR trade_destination IN (SELECT t FROM tokens)) AND regexp_full_match(trade_destination, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(trade_destination) AS DOUBLE) END) AS min, max(CASE WHEN NOT (trade_destination IS NULL OR trade_destination IN (SELECT t FROM tokens)) AND regexp_full_match(trade_destination, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(trade_destination) AS DOUBLE) END) AS max, avg(CASE WHEN NOT (trade_destination IS NULL OR trade_destination IN (SELECT t FROM tokens)) AND regexp_full_match(trade_destination, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') THEN TRY_CAST(trim(trade_destination) AS DOUBLE) END) AS mean
    FROM registry_feed
)
SELECT source_dataset, column_name, data_type, rows - missing_count AS non_null_count, missing_count,
       round(missing_count * 100.0 / rows, 2) AS missing_percentage,
       distinct_values + CASE WHEN missing_count > 0 THEN 1 ELSE 0 END AS unique_count, min, max, mean
FROM p
