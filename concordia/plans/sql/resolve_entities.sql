-- Canonical entity and codes of every econ_export label.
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
src AS (SELECT row_index, country_label AS raw, CASE WHEN country_label IN (SELECT t FROM tokens) THEN NULL ELSE country_label END AS cell FROM econ_export),
lab AS (SELECT *, trim(regexp_replace(regexp_replace(lower(cell), '[^\p{L}\p{N}\s]', '', 'g'), '\s+', ' ', 'g')) AS label FROM src)
SELECT l.row_index, l.raw,
       CASE WHEN l.cell IS NULL THEN '' WHEN d.canonical IS NOT NULL THEN d.canonical ELSE upper(l.label) END AS country_name,
       k.iso_alpha2, k.iso_alpha3,
       d.canonical IS NOT NULL AS resolved,
       coalesce(d.canonical IS NOT NULL AND l.raw <> d.canonical, false) AS changed
FROM lab l LEFT JOIN dict d ON l.label = d.label LEFT JOIN codes k ON d.entity = k.entity
