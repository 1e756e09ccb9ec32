-- econ_export gdp (NaN and negatives as NULL) with missing cells set to the column mean and flagged.
WITH c AS (SELECT row_index, CASE WHEN NOT isnan(gdp_2023) AND gdp_2023 >= 0 THEN gdp_2023 END AS g FROM econ_export),
m AS (SELECT avg(g) AS m FROM c)
SELECT row_index, coalesce(g, m) AS gdp, g IS NULL AND m IS NOT NULL AS imputed FROM c, m
