-- Missing cells (NULL, NaN or a null token) of each raw source and their share of all its cells.
WITH tokens(t) AS (
    VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'), ('1.#IND'),
           ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')
),
m AS (
    SELECT 'econ_export' AS source_dataset, count(*) AS rows, 6 AS columns, CAST(coalesce(sum(CAST(country_label IS NULL OR country_label IN (SELECT t FROM tokens) AS INTEGER) + CAST(gdp_2023 IS NULL OR isnan(gdp_2023) AS INTEGER) + CAST(population_mn IS NULL OR isnan(population_mn) AS INTEGER) + CAST(series_code IS NULL OR series_code IN (SELECT t FROM tokens) AS INTEGER) + CAST(region_note IS NULL OR region_note IN (SELECT t FROM tokens) AS INTEGER) + CAST(last_updated IS NULL AS INTEGER)), 0) AS BIGINT) AS missing FROM econ_export
    UNION ALL SELECT 'health_survey' AS source_dataset, count(*) AS rows, 5 AS columns, CAST(coalesce(sum(CAST(nation IS NULL OR nation IN (SELECT t FROM tokens) AS INTEGER) + CAST(year_text IS NULL OR year_text IN (SELECT t FROM tokens) AS INTEGER) + CAST(life_expectancy_text IS NULL OR life_expectancy_text IN (SELECT t FROM tokens) AS INTEGER) + CAST(survey_wave IS NULL OR survey_wave IN (SELECT t FROM tokens) AS INTEGER) + CAST(comment_text IS NULL OR comment_text IN (SELECT t FROM tokens) AS INTEGER)), 0) AS BIGINT) AS missing FROM health_survey
    UNION ALL SELECT 'registry_feed' AS source_dataset, count(*) AS rows, 6 AS columns, CAST(coalesce(sum(CAST(country IS NULL OR country IN (SELECT t FROM tokens) AS INTEGER) + CAST(gdp_usd IS NULL OR gdp_usd IN (SELECT t FROM tokens) AS INTEGER) + CAST(pop IS NULL OR pop IN (SELECT t FROM tokens) AS INTEGER) + CAST(report_year IS NULL AS INTEGER) + CAST(life_exp IS NULL OR isnan(life_exp) AS INTEGER) + CAST(trade_destination IS NULL OR trade_destination IN (SELECT t FROM tokens) AS INTEGER)), 0) AS BIGINT) AS missing FROM registry_feed
)
SELECT source_dataset, rows, CAST(columns AS INTEGER) AS columns, missing, coalesce(missing / nullif(rows * columns, 0), 0.0) AS missing_ratio FROM m
