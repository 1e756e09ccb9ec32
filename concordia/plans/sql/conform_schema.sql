-- econ_export cleaned and deduplicated, with exactly the seven canonical columns.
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
e AS (SELECT row_index, CASE WHEN country_label IN (SELECT t FROM tokens) THEN NULL ELSE country_label END AS cell, gdp_2023, population_mn, series_code, region_note, last_updated FROM econ_export),
ec AS (
    SELECT e.row_index,
           CASE WHEN e.cell IS NULL THEN '' WHEN d.canonical IS NOT NULL THEN d.canonical ELSE upper(trim(regexp_replace(regexp_replace(lower(e.cell), '[^\p{L}\p{N}\s]', '', 'g'), '\s+', ' ', 'g'))) END AS country_name,
           k.iso_alpha2, k.iso_alpha3,
           CASE WHEN NOT isnan(gdp_2023) AND gdp_2023 >= 0 THEN gdp_2023 END AS gdp,
           CASE WHEN NOT isnan(population_mn) AND population_mn >= 0 THEN population_mn END AS population,
           CAST(NULL AS BIGINT) AS year, CAST(NULL AS DOUBLE) AS life_expectancy,
           series_code, region_note, last_updated
    FROM e LEFT JOIN dict d ON trim(regexp_replace(regexp_replace(lower(e.cell), '[^\p{L}\p{N}\s]', '', 'g'), '\s+', ' ', 'g')) = d.label LEFT JOIN codes k ON d.entity = k.entity
)
SELECT min(row_index) AS row_index, country_name, iso_alpha2, iso_alpha3, gdp, population, year, life_expectancy
FROM ec GROUP BY country_name, iso_alpha2, iso_alpha3, gdp, population, year, life_expectancy, series_code, region_note, last_updated
