SELECT file_name, file_kind, count(*) AS total_lines,
    count(*) FILTER (outcome = 'skipped') AS skipped_lines,
    count(*) FILTER (outcome = 'loaded') AS loaded_lines,
    count(*) FILTER (outcome = 'rejected') AS rejected_lines
FROM csv_lines
GROUP BY file_name, file_kind
