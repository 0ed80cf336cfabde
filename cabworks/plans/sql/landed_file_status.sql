WITH delivered AS (
  SELECT source_file AS file_name, count(*) AS file_rows FROM trip_records GROUP BY 1
), loaded AS (
  SELECT source_file AS file_name, count(*) AS bronze_rows, max(ingested_at) AS last_ingested_at
  FROM bronze_trips GROUP BY 1
)
SELECT l.file_name, l.landed_at, coalesce(d.file_rows, 0) AS file_rows,
       coalesce(b.bronze_rows, 0) AS bronze_rows, b.last_ingested_at,
       coalesce(l.landed_at > b.last_ingested_at, false) AS redelivered
FROM landed_files l LEFT JOIN delivered d USING (file_name) LEFT JOIN loaded b USING (file_name)
