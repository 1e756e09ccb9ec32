-- Repeated (run_id, country_name) keys of the stored runs.
WITH g AS (SELECT run_id, country_name, count(*) AS n FROM published_output GROUP BY ALL HAVING count(*) > 1)
SELECT count(*) AS duplicate_groups, CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicate_rows,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS surplus_rows FROM g
