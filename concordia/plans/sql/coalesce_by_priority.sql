-- Per country and column the highest-priority non-NULL value and the source it came from.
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
)
SELECT country_name,
       arg_min(gdp, priority) FILTER (WHERE gdp IS NOT NULL) AS gdp,
       arg_min(source, priority) FILTER (WHERE gdp IS NOT NULL) AS gdp_source,
       arg_min(population, priority) FILTER (WHERE population IS NOT NULL) AS population,
       arg_min(source, priority) FILTER (WHERE population IS NOT NULL) AS population_source,
       arg_min(year, priority) FILTER (WHERE year IS NOT NULL) AS year,
       arg_min(source, priority) FILTER (WHERE year IS NOT NULL) AS year_source,
       arg_min(life_expectancy, priority) FILTER (WHERE life_expectancy IS NOT NULL) AS life_expectancy,
       arg_min(source, priority) FILTER (WHERE life_expectancy IS NOT NULL) AS life_expectancy_source
FROM reduced GROUP BY country_name
