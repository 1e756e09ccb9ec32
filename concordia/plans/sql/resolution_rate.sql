-- Share of each source's non-missing labels that resolve to a known entity.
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
v AS (
    SELECT 'econ_export' AS source_dataset, country_label AS raw FROM econ_export WHERE country_label IS NOT NULL AND country_label NOT IN (SELECT t FROM tokens)
    UNION ALL SELECT 'health_survey' AS source_dataset, nation AS raw FROM health_survey WHERE nation IS NOT NULL AND nation NOT IN (SELECT t FROM tokens)
    UNION ALL SELECT 'registry_feed' AS source_dataset, country AS raw FROM registry_feed WHERE country IS NOT NULL AND country NOT IN (SELECT t FROM tokens)
),
r AS (SELECT v.source_dataset, d.label IS NOT NULL AS hit FROM v LEFT JOIN dict d ON trim(regexp_replace(regexp_replace(lower(v.raw), '[^\p{L}\p{N}\s]', '', 'g'), '\s+', ' ', 'g')) = d.label)
SELECT source_dataset, count(*) AS labels, count(*) FILTER (WHERE hit) AS resolved, count(*) FILTER (WHERE NOT hit) AS unresolved,
       coalesce(count(*) FILTER (WHERE hit) / nullif(count(*), 0), 0.0) AS rate
FROM r GROUP BY source_dataset
