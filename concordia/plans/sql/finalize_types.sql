-- Stored rows with an upper-case key ('NAN' as NULL) and NaN metrics as NULL.
SELECT run_id, CASE WHEN upper(country_name) <> 'NAN' THEN upper(country_name) END AS country_name, iso_alpha2, iso_alpha3,
       CASE WHEN NOT isnan(gdp) THEN gdp END AS gdp, CASE WHEN NOT isnan(population) THEN population END AS population,
       CAST(year AS BIGINT) AS year, CASE WHEN NOT isnan(life_expectancy) THEN life_expectancy END AS life_expectancy
FROM published_output
