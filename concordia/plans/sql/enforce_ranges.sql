-- registry_feed gdp (at least 0) and life expectancy (0 to 120) with violations nulled and flagged.
WITH tokens(t) AS (
    VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'), ('1.#IND'),
           ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')
),
c AS (SELECT row_index, TRY_CAST(nullif(regexp_extract(CASE WHEN gdp_usd IN (SELECT t FROM tokens) THEN NULL ELSE gdp_usd END, '[-+]?[0-9]*\.[0-9]+|[0-9]+', 0), '') AS DOUBLE) AS g, CASE WHEN NOT isnan(life_exp) THEN life_exp END AS le FROM registry_feed)
SELECT row_index, CASE WHEN g >= 0 THEN g END AS gdp, coalesce(g < 0, false) AS gdp_violation,
       CASE WHEN le BETWEEN 0 AND 120 THEN le END AS life_expectancy, coalesce(le < 0 OR le > 120, false) AS le_violation
FROM c
