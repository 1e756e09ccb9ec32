-- Share of each source's rows whose exact raw country text repeats (missing cells are one value).
WITH tokens(t) AS (
    VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'), ('1.#IND'),
           ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')
),
v AS (
    SELECT 'econ_export' AS source_dataset, CASE WHEN country_label IS NULL OR country_label IN (SELECT t FROM tokens) THEN NULL ELSE country_label END AS k FROM econ_export
    UNION ALL SELECT 'health_survey' AS source_dataset, CASE WHEN nation IS NULL OR nation IN (SELECT t FROM tokens) THEN NULL ELSE nation END AS k FROM health_survey
    UNION ALL SELECT 'registry_feed' AS source_dataset, CASE WHEN country IS NULL OR country IN (SELECT t FROM tokens) THEN NULL ELSE country END AS k FROM registry_feed
),
g AS (SELECT source_dataset, k, count(*) AS n FROM v GROUP BY ALL)
SELECT source_dataset, CAST(sum(n) AS BIGINT) AS rows, CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS dup_rows,
       coalesce(sum(n) FILTER (WHERE n > 1), 0) / sum(n) AS ratio
FROM g GROUP BY source_dataset
