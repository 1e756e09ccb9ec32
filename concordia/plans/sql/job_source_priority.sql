-- Each job's distinct requested files numbered by upload time, ties to the smaller file id.
WITH d AS (SELECT job_id, file_id, CAST(min(sort_order) AS INTEGER) AS requested_order FROM job_sources GROUP BY ALL)
SELECT d.job_id, d.file_id,
       CAST(row_number() OVER (PARTITION BY d.job_id ORDER BY f.uploaded_at NULLS LAST, d.file_id) - 1 AS INTEGER) AS priority,
       d.requested_order, f.uploaded_at
FROM d LEFT JOIN source_files f ON d.file_id = f.file_id
