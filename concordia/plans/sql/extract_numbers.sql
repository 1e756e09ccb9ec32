-- First number of every registry_feed gdp_usd cell; text with no number is a conversion error.
WITH tokens(t) AS (
    VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'), ('1.#IND'),
           ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')
),
c AS (SELECT row_index, gdp_usd AS raw, CASE WHEN gdp_usd IN (SELECT t FROM tokens) THEN NULL ELSE gdp_usd END AS cell FROM registry_feed)
SELECT row_index, raw, TRY_CAST(nullif(regexp_extract(cell, '[-+]?[0-9]*\.[0-9]+|[0-9]+', 0), '') AS DOUBLE) AS value, coalesce(cell IS NOT NULL AND TRY_CAST(nullif(regexp_extract(cell, '[-+]?[0-9]*\.[0-9]+|[0-9]+', 0), '') AS DOUBLE) IS NULL, false) AS conversion_error FROM c
