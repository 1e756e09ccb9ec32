-- econ_export population (NaN and negatives as NULL) with missing cells set to 0.0 and flagged.
WITH c AS (SELECT row_index, CASE WHEN NOT isnan(population_mn) AND population_mn >= 0 THEN population_mn END AS p FROM econ_export)
SELECT row_index, coalesce(p, 0.0) AS population, p IS NULL AS imputed FROM c
