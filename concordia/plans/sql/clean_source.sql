-- health_survey cleaned into canonical columns; exact copies keep only their first row.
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
h AS (
    SELECT row_index, CASE WHEN nation IN (SELECT t FROM tokens) THEN NULL ELSE nation END AS cell, regexp_replace(CASE WHEN year_text IN (SELECT t FROM tokens) THEN NULL ELSE year_text END, '^\s+|\s+$', '', 'g') AS y,
           TRY_CAST(nullif(regexp_extract(CASE WHEN life_expectancy_text IN (SELECT t FROM tokens) THEN NULL ELSE life_expectancy_text END, '[-+]?[0-9]*\.[0-9]+|[0-9]+', 0), '') AS DOUBLE) AS le, survey_wave, comment_text
    FROM health_survey
),
hc AS (
    SELECT h.row_index,
           CASE WHEN h.cell IS NULL THEN '' WHEN d.canonical IS NOT NULL THEN d.canonical ELSE upper(trim(regexp_replace(regexp_replace(lower(h.cell), '[^\p{L}\p{N}\s]', '', 'g'), '\s+', ' ', 'g'))) END AS country_name,
           k.iso_alpha2, k.iso_alpha3, CAST(NULL AS DOUBLE) AS gdp, CAST(NULL AS DOUBLE) AS population,
           CAST(coalesce(
               CASE WHEN regexp_full_match(h.y, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN year(try_strptime(h.y, '%Y-%m-%d')) END,
               CASE WHEN regexp_full_match(h.y, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN year(try_strptime(h.y, '%Y-%m-%dT%H:%M:%S')) END,
               CASE WHEN regexp_full_match(h.y, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN year(try_strptime(h.y, '%d/%m/%Y')) END,
               CASE WHEN regexp_full_match(h.y, '[0-9]{8}') THEN year(try_strptime(h.y, '%Y%m%d')) END,
               CASE WHEN regexp_full_match(lower(h.y), '(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) [0-9]{4}') THEN CAST(right(h.y, 4) AS INTEGER) END,
               TRY_CAST(nullif(regexp_extract(h.y, '(?:^|[^0-9])((?:19|20)[0-9]{2})(?:[^0-9]|$)', 1), '') AS INTEGER),
               CASE WHEN regexp_full_match(replace(h.y, ',', ''), '\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*')
                         AND TRY_CAST(trim(replace(h.y, ',', '')) AS DOUBLE) BETWEEN 1900 AND 2100
                         AND TRY_CAST(trim(replace(h.y, ',', '')) AS DOUBLE) = floor(TRY_CAST(trim(replace(h.y, ',', '')) AS DOUBLE))
                    THEN CAST(TRY_CAST(trim(replace(h.y, ',', '')) AS DOUBLE) AS INTEGER) END
           ) AS BIGINT) AS year,
           CASE WHEN h.le BETWEEN 0 AND 120 THEN h.le END AS life_expectancy,
           h.survey_wave, h.comment_text
    FROM h LEFT JOIN dict d ON trim(regexp_replace(regexp_replace(lower(h.cell), '[^\p{L}\p{N}\s]', '', 'g'), '\s+', ' ', 'g')) = d.label LEFT JOIN codes k ON d.entity = k.entity
),
survivors AS (
    SELECT min(row_index) AS row_index, country_name, iso_alpha2, iso_alpha3, gdp, population, year, life_expectancy
    FROM hc GROUP BY country_name, iso_alpha2, iso_alpha3, gdp, population, year, life_expectancy, survey_wave, comment_text
)
SELECT * FROM survivors
