-- Year of every health_survey year_text cell.
WITH tokens(t) AS (
    VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'), ('1.#IND'),
           ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')
),
c AS (SELECT row_index, year_text AS raw, regexp_replace(CASE WHEN year_text IN (SELECT t FROM tokens) THEN NULL ELSE year_text END, '^\s+|\s+$', '', 'g') AS y FROM health_survey),
v AS (SELECT row_index, raw, CAST(coalesce(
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
           ) AS BIGINT) AS year FROM c)
SELECT row_index, raw, year, year IS NOT NULL AS normalized FROM v
