-- Non-missing text and timestamp cells that are not plain numbers, per raw source.
WITH tokens(t) AS (
    VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'), ('1.#IND'),
           ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')
),
m AS (
    SELECT 'econ_export' AS source_dataset, count(*) AS rows, CAST(coalesce(sum(CAST(NOT (country_label IS NULL OR country_label IN (SELECT t FROM tokens)) AND NOT regexp_full_match(country_label, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') AS INTEGER) + CAST(NOT (series_code IS NULL OR series_code IN (SELECT t FROM tokens)) AND NOT regexp_full_match(series_code, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') AS INTEGER) + CAST(NOT (region_note IS NULL OR region_note IN (SELECT t FROM tokens)) AND NOT regexp_full_match(region_note, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') AS INTEGER) + CAST(last_updated IS NOT NULL AS INTEGER)), 0) AS BIGINT) AS non_numeric FROM econ_export
    UNION ALL SELECT 'health_survey' AS source_dataset, count(*) AS rows, CAST(coalesce(sum(CAST(NOT (nation IS NULL OR nation IN (SELECT t FROM tokens)) AND NOT regexp_full_match(nation, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') AS INTEGER) + CAST(NOT (year_text IS NULL OR year_text IN (SELECT t FROM tokens)) AND NOT regexp_full_match(year_text, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') AS INTEGER) + CAST(NOT (life_expectancy_text IS NULL OR life_expectancy_text IN (SELECT t FROM tokens)) AND NOT regexp_full_match(life_expectancy_text, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') AS INTEGER) + CAST(NOT (survey_wave IS NULL OR survey_wave IN (SELECT t FROM tokens)) AND NOT regexp_full_match(survey_wave, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') AS INTEGER) + CAST(NOT (comment_text IS NULL OR comment_text IN (SELECT t FROM tokens)) AND NOT regexp_full_match(comment_text, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') AS INTEGER)), 0) AS BIGINT) AS non_numeric FROM health_survey
    UNION ALL SELECT 'registry_feed' AS source_dataset, count(*) AS rows, CAST(coalesce(sum(CAST(NOT (country IS NULL OR country IN (SELECT t FROM tokens)) AND NOT regexp_full_match(country, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') AS INTEGER) + CAST(NOT (gdp_usd IS NULL OR gdp_usd IN (SELECT t FROM tokens)) AND NOT regexp_full_match(gdp_usd, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') AS INTEGER) + CAST(NOT (pop IS NULL OR pop IN (SELECT t FROM tokens)) AND NOT regexp_full_match(pop, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') AS INTEGER) + CAST(NOT (trade_destination IS NULL OR trade_destination IN (SELECT t FROM tokens)) AND NOT regexp_full_match(trade_destination, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') AS INTEGER)), 0) AS BIGINT) AS non_numeric FROM registry_feed
)
SELECT source_dataset, non_numeric, coalesce(non_numeric / nullif(rows, 0), 0.0) AS ratio FROM m
