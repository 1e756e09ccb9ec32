-- Whole-number scores before (weighted raw profiles) and after (harmonized table), then each after-deduction.
WITH tokens(t) AS (
    VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'), ('1.#IND'),
           ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')
),
claims AS (
    SELECT position, canonical, generate_subscripts(lst, 1) AS claim, unnest(lst) AS text
    FROM (
        SELECT position, canonical,
               list_concat([canonical], coalesce(aliases, []),
                           list_filter([nullif(upper(iso_alpha2), ''), nullif(upper(iso_alpha3), '')], lambda x: x IS NOT NULL)) AS lst
        FROM country_aliases
    )
),
dict AS (
    SELECT label, arg_min(position, position * 100000 + claim) AS entity,
           arg_min(canonical, position * 100000 + claim) AS canonical
    FROM (
        SELECT *, trim(regexp_replace(regexp_replace(lower(text), '[^\p{L}\p{N}\s]', '', 'g'), '\s+', ' ', 'g')) AS label
        FROM claims
    )
    GROUP BY label
),
codes AS (
    SELECT position AS entity, nullif(upper(iso_alpha2), '') AS iso_alpha2, nullif(upper(iso_alpha3), '') AS iso_alpha3
    FROM country_aliases
),
econ AS (
    SELECT 0 AS priority, 'econ_export' AS source, row_index, CASE WHEN country_label IN (SELECT t FROM tokens) THEN NULL ELSE country_label END AS cell,
           CASE WHEN NOT isnan(gdp_2023) AND gdp_2023 >= 0 THEN gdp_2023 END AS gdp,
           CASE WHEN NOT isnan(population_mn) AND population_mn >= 0 THEN population_mn END AS population,
           CAST(NULL AS BIGINT) AS year, CAST(NULL AS DOUBLE) AS life_expectancy
    FROM econ_export
),
health_raw AS (
    SELECT row_index, CASE WHEN nation IN (SELECT t FROM tokens) THEN NULL ELSE nation END AS cell,
           regexp_replace(CASE WHEN year_text IN (SELECT t FROM tokens) THEN NULL ELSE year_text END, '^\s+|\s+$', '', 'g') AS y,
           TRY_CAST(nullif(regexp_extract(CASE WHEN life_expectancy_text IN (SELECT t FROM tokens) THEN NULL ELSE life_expectancy_text END, '[-+]?[0-9]*\.[0-9]+|[0-9]+', 0), '') AS DOUBLE) AS le
    FROM health_survey
),
health AS (
    SELECT 1 AS priority, 'health_survey' AS source, row_index, cell,
           CAST(NULL AS DOUBLE) AS gdp, CAST(NULL AS DOUBLE) AS population,
           CAST(coalesce(
               CASE WHEN regexp_full_match(y, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN year(try_strptime(y, '%Y-%m-%d')) END,
               CASE WHEN regexp_full_match(y, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN year(try_strptime(y, '%Y-%m-%dT%H:%M:%S')) END,
               CASE WHEN regexp_full_match(y, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN year(try_strptime(y, '%d/%m/%Y')) END,
               CASE WHEN regexp_full_match(y, '[0-9]{8}') THEN year(try_strptime(y, '%Y%m%d')) END,
               CASE WHEN regexp_full_match(lower(y), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{4}') THEN CAST(right(y, 4) AS INTEGER) END,
               TRY_CAST(nullif(regexp_extract(y, '(?:^|[^0-9])((?:19|20)[0-9]{2})(?:[^0-9]|$)', 1), '') AS INTEGER),
               CASE WHEN regexp_full_match(replace(y, ',', ''), '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*')
                         AND TRY_CAST(trim(replace(y, ',', '')) AS DOUBLE) BETWEEN 1900 AND 2100
                         AND TRY_CAST(trim(replace(y, ',', '')) AS DOUBLE) = floor(TRY_CAST(trim(replace(y, ',', '')) AS DOUBLE))
                    THEN CAST(TRY_CAST(trim(replace(y, ',', '')) AS DOUBLE) AS INTEGER) END
           ) AS BIGINT) AS year,
           CASE WHEN le BETWEEN 0 AND 120 THEN le END AS life_expectancy
    FROM health_raw
),
registry_raw AS (
    SELECT row_index, CASE WHEN country IN (SELECT t FROM tokens) THEN NULL ELSE country END AS cell, TRY_CAST(nullif(regexp_extract(CASE WHEN gdp_usd IN (SELECT t FROM tokens) THEN NULL ELSE gdp_usd END, '[-+]?[0-9]*\.[0-9]+|[0-9]+', 0), '') AS DOUBLE) AS g, TRY_CAST(nullif(regexp_extract(CASE WHEN pop IN (SELECT t FROM tokens) THEN NULL ELSE pop END, '[-+]?[0-9]*\.[0-9]+|[0-9]+', 0), '') AS DOUBLE) AS p, report_year, life_exp
    FROM registry_feed
),
registry AS (
    SELECT 2 AS priority, 'registry_feed' AS source, row_index, cell,
           CASE WHEN g >= 0 THEN g END AS gdp, CASE WHEN p >= 0 THEN p END AS population,
           CAST(report_year AS BIGINT) AS year,
           CASE WHEN NOT isnan(life_exp) AND life_exp BETWEEN 0 AND 120 THEN life_exp END AS life_expectancy
    FROM registry_raw
),
stacked AS (
    SELECT s.*, trim(regexp_replace(regexp_replace(lower(cell), '[^\p{L}\p{N}\s]', '', 'g'), '\s+', ' ', 'g')) AS label
    FROM (SELECT * FROM econ UNION ALL SELECT * FROM health UNION ALL SELECT * FROM registry) s
),
resolved AS (
    SELECT s.priority, s.source, s.row_index, s.gdp, s.population, s.year, s.life_expectancy, d.entity,
           CASE WHEN s.cell IS NULL THEN '' WHEN d.canonical IS NOT NULL THEN d.canonical ELSE upper(s.label) END AS country_name
    FROM stacked s LEFT JOIN dict d ON s.label = d.label
),
reduced AS (
    SELECT priority, source, country_name,
           arg_min(entity, row_index) FILTER (WHERE entity IS NOT NULL) AS entity,
           arg_min(gdp, row_index) FILTER (WHERE gdp IS NOT NULL) AS gdp,
           arg_min(population, row_index) FILTER (WHERE population IS NOT NULL) AS population,
           arg_min(year, row_index) FILTER (WHERE year IS NOT NULL) AS year,
           arg_min(life_expectancy, row_index) FILTER (WHERE life_expectancy IS NOT NULL) AS life_expectancy
    FROM resolved 
    GROUP BY priority, source, country_name
),
combined AS (
    SELECT country_name,
           arg_min(entity, priority) FILTER (WHERE entity IS NOT NULL) AS entity,
           arg_min(gdp, priority) FILTER (WHERE gdp IS NOT NULL) AS gdp,
           arg_min(population, priority) FILTER (WHERE population IS NOT NULL) AS population,
           arg_min(year, priority) FILTER (WHERE year IS NOT NULL) AS year,
           arg_min(life_expectancy, priority) FILTER (WHERE life_expectancy IS NOT NULL) AS life_expectancy
    FROM reduced
    GROUP BY country_name
),
canonical AS (
    SELECT c.country_name, k.iso_alpha2, k.iso_alpha3, c.gdp, c.population, c.year, c.life_expectancy
    FROM combined c LEFT JOIN codes k ON c.entity = k.entity
),
raw_counts AS (
    SELECT 'econ_export' AS source_dataset, 0 AS priority, count(*) AS rows, 6 AS columns,
           sum(CAST(country_label IS NULL OR country_label IN (SELECT t FROM tokens) AS INTEGER) + CAST(gdp_2023 IS NULL OR isnan(gdp_2023) AS INTEGER) + CAST(population_mn IS NULL OR isnan(population_mn) AS INTEGER) + CAST(series_code IS NULL OR series_code IN (SELECT t FROM tokens) AS INTEGER) + CAST(region_note IS NULL OR region_note IN (SELECT t FROM tokens) AS INTEGER) + CAST(last_updated IS NULL AS INTEGER)) AS missing,
           sum(CAST(NOT (country_label IS NULL OR country_label IN (SELECT t FROM tokens)) AND NOT regexp_full_match(country_label, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') AS INTEGER) + CAST(NOT (series_code IS NULL OR series_code IN (SELECT t FROM tokens)) AND NOT regexp_full_match(series_code, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') AS INTEGER) + CAST(NOT (region_note IS NULL OR region_note IN (SELECT t FROM tokens)) AND NOT regexp_full_match(region_note, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') AS INTEGER) + CAST(last_updated IS NOT NULL AS INTEGER)) AS non_numeric
    FROM econ_export
    UNION ALL SELECT 'health_survey', 1, count(*), 5,
           sum(CAST(nation IS NULL OR nation IN (SELECT t FROM tokens) AS INTEGER) + CAST(year_text IS NULL OR year_text IN (SELECT t FROM tokens) AS INTEGER) + CAST(life_expectancy_text IS NULL OR life_expectancy_text IN (SELECT t FROM tokens) AS INTEGER) + CAST(survey_wave IS NULL OR survey_wave IN (SELECT t FROM tokens) AS INTEGER) + CAST(comment_text IS NULL OR comment_text IN (SELECT t FROM tokens) AS INTEGER)),
           sum(CAST(NOT (nation IS NULL OR nation IN (SELECT t FROM tokens)) AND NOT regexp_full_match(nation, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') AS INTEGER) + CAST(NOT (year_text IS NULL OR year_text IN (SELECT t FROM tokens)) AND NOT regexp_full_match(year_text, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') AS INTEGER) + CAST(NOT (life_expectancy_text IS NULL OR life_expectancy_text IN (SELECT t FROM tokens)) AND NOT regexp_full_match(life_expectancy_text, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') AS INTEGER) + CAST(NOT (survey_wave IS NULL OR survey_wave IN (SELECT t FROM tokens)) AND NOT regexp_full_match(survey_wave, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') AS INTEGER) + CAST(NOT (comment_text IS NULL OR comment_text IN (SELECT t FROM tokens)) AND NOT regexp_full_match(comment_text, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') AS INTEGER))
    FROM health_survey
    UNION ALL SELECT 'registry_feed', 2, count(*), 6,
           sum(CAST(country IS NULL OR country IN (SELECT t FROM tokens) AS INTEGER) + CAST(gdp_usd IS NULL OR gdp_usd IN (SELECT t FROM tokens) AS INTEGER) + CAST(pop IS NULL OR pop IN (SELECT t FROM tokens) AS INTEGER) + CAST(report_year IS NULL AS INTEGER) + CAST(life_exp IS NULL OR isnan(life_exp) AS INTEGER) + CAST(trade_destination IS NULL OR trade_destination IN (SELECT t FROM tokens) AS INTEGER)),
           sum(CAST(NOT (country IS NULL OR country IN (SELECT t FROM tokens)) AND NOT regexp_full_match(country, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') AS INTEGER) + CAST(NOT (gdp_usd IS NULL OR gdp_usd IN (SELECT t FROM tokens)) AND NOT regexp_full_match(gdp_usd, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') AS INTEGER) + CAST(NOT (pop IS NULL OR pop IN (SELECT t FROM tokens)) AND NOT regexp_full_match(pop, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') AS INTEGER) + CAST(NOT (trade_destination IS NULL OR trade_destination IN (SELECT t FROM tokens)) AND NOT regexp_full_match(trade_destination, '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*') AS INTEGER))
    FROM registry_feed
),
keyv AS (
    SELECT 'econ_export' AS source_dataset, CASE WHEN country_label IN (SELECT t FROM tokens) THEN NULL ELSE country_label END AS k FROM econ_export
    UNION ALL SELECT 'health_survey', CASE WHEN nation IN (SELECT t FROM tokens) THEN NULL ELSE nation END FROM health_survey
    UNION ALL SELECT 'registry_feed', CASE WHEN country IN (SELECT t FROM tokens) THEN NULL ELSE country END FROM registry_feed
),
dups AS (
    SELECT source_dataset, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS dup_rows
    FROM (SELECT source_dataset, k, count(*) AS n FROM keyv GROUP BY ALL) GROUP BY source_dataset
),
res AS (
    SELECT v.source_dataset, count(*) FILTER (WHERE v.k IS NOT NULL) AS labels,
           count(*) FILTER (WHERE v.k IS NOT NULL AND d.label IS NOT NULL) AS resolved
    FROM keyv v LEFT JOIN dict d ON trim(regexp_replace(regexp_replace(lower(v.k), '[^\p{L}\p{N}\s]', '', 'g'), '\s+', ' ', 'g')) = d.label GROUP BY v.source_dataset
),
ratios AS (
    SELECT r.source_dataset, r.priority, r.rows, r.columns, r.missing, r.non_numeric, u.dup_rows, s.labels, s.resolved,
           least(coalesce(r.missing / nullif(r.rows * r.columns, 0), 0), 1) * 25 AS u_missing,
           least(coalesce(u.dup_rows / nullif(r.rows, 0), 0), 1) * 10 AS u_duplicates,
           least(1 - coalesce(s.resolved / nullif(s.labels, 0), 0), 1) * 20 AS u_unresolved_country,
           least(coalesce(r.non_numeric / nullif(r.rows, 0), 0), 1) * 15 AS u_conversion
    FROM raw_counts r JOIN dups u USING (source_dataset) JOIN res s USING (source_dataset)
),
profiles AS (
    SELECT *, round(u_missing, 2) AS missing_d, round(u_duplicates, 2) AS duplicates_d,
           round(u_unresolved_country, 2) AS unresolved_d, round(u_conversion, 2) AS conversion_d,
           greatest(0, 100 - u_missing - u_duplicates - u_unresolved_country - u_conversion) AS u_score,
           round(greatest(0, 100 - round(u_missing, 2) - round(u_duplicates, 2) - round(u_unresolved_country, 2) - round(u_conversion, 2)), 2) AS score
    FROM ratios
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
),
shape AS (
    SELECT count(*) AS n,
           sum(CAST(country_name IS NULL AS INTEGER) + CAST(iso_alpha2 IS NULL AS INTEGER) + CAST(iso_alpha3 IS NULL AS INTEGER)
               + CAST(gdp IS NULL AS INTEGER) + CAST(population IS NULL AS INTEGER) + CAST(year IS NULL AS INTEGER)
               + CAST(life_expectancy IS NULL AS INTEGER)) AS nulls
    FROM canonical
),
ev AS (SELECT count(*) FILTER (WHERE kind = 'CONVERSION_ERROR') AS conv, count(*) FILTER (WHERE kind = 'RANGE_VIOLATION') AS rng FROM events),
d AS (
    SELECT round(least(nulls / (7.0 * n), 1.0) * 25, 2) AS missing, round(least(conv / n, 1.0) * 15, 2) AS conversion,
           round(least(rng / n, 1.0) * 15, 2) AS range FROM shape, ev
),
after AS (SELECT round(greatest(0.0, 100 - missing - conversion - range), 2) AS score, * FROM d),
before AS (SELECT round(sum(u_score * greatest(rows, 1)) / sum(greatest(rows, 1)), 2) AS score FROM profiles)
SELECT 'before' AS item, round((SELECT score FROM before), 0) AS value
UNION ALL SELECT 'after', round(score, 0) FROM after
UNION ALL SELECT 'deduction_missing', missing FROM after
UNION ALL SELECT 'deduction_duplicates', 0.0 FROM after
UNION ALL SELECT 'deduction_unresolved_country', 0.0 FROM after
UNION ALL SELECT 'deduction_conversion', conversion FROM after
UNION ALL SELECT 'deduction_range', range FROM after
UNION ALL SELECT 'deduction_schema', 0.0 FROM after
