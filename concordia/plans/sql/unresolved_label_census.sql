-- Labels no alias resolves, with their cell count and the sources they occur in.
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
cells AS (
    SELECT 0 AS priority, 'econ_export' AS source, country_label AS raw FROM econ_export
    UNION ALL SELECT 1, 'health_survey', nation FROM health_survey
    UNION ALL SELECT 2, 'registry_feed', country FROM registry_feed
),
labelled AS (
    SELECT priority, source, trim(regexp_replace(regexp_replace(lower(raw), '[^\p{L}\p{N}\s]', '', 'g'), '\s+', ' ', 'g')) AS label FROM cells
    WHERE raw IS NOT NULL AND raw NOT IN (SELECT t FROM tokens)
),
misses AS (
    SELECT l.priority, l.source, upper(l.label) AS country_name FROM labelled l LEFT JOIN dict d ON l.label = d.label
    WHERE d.label IS NULL
),
per_source AS (SELECT country_name, priority, source, count(*) AS n FROM misses GROUP BY ALL)
SELECT country_name, CAST(sum(n) AS BIGINT) AS rows, list(source ORDER BY priority) AS sources
FROM per_source GROUP BY country_name
