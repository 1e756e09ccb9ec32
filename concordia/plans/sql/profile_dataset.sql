-- One raw profile row per source: shape, repeated-key rows, score, deductions and issues.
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
)
SELECT source_dataset, CAST(rows AS BIGINT) AS row_count, CAST(columns AS INTEGER) AS column_count, CAST(dup_rows AS BIGINT) AS duplicate_rows,
       score, missing_d AS missing, duplicates_d AS duplicates, unresolved_d AS unresolved_country, conversion_d AS conversion,
       list_filter([CASE WHEN dup_rows > 0 THEN 'duplicate_keys' END, CASE WHEN labels - resolved > 0 THEN 'unresolved_labels' END,
                    CASE WHEN non_numeric > 0 THEN 'non_numeric_strings' END, CASE WHEN missing > 0 THEN 'missing_cells' END],
                   lambda x: x IS NOT NULL) AS issues
FROM profiles
