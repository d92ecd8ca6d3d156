-- Files admitted by name, with base name, stem and effective source name.
SELECT file_id,
       job_id,
       original_filename AS file_name,
       regexp_replace(original_filename, '\.[^.]*$', '') AS stem,
       CASE WHEN source_name IS NULL OR source_name = '' THEN regexp_replace(original_filename, '\.[^.]*$', '')
            ELSE source_name END AS source_name,
       landed_at
FROM landed_files
WHERE lower(original_filename) LIKE '%.csv'
