-- Lookup form of every health_survey nation label.
SELECT row_index, nation AS raw, trim(regexp_replace(regexp_replace(lower(nation), '[^\p{L}\p{N}\s]', '', 'g'), '\s+', ' ', 'g')) AS label FROM health_survey
