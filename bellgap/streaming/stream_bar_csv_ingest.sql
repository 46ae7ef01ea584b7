SELECT file_path, count(*) AS total_lines,
    count(*) FILTER (reason IS NULL) AS accepted_lines,
    count(reason) AS other_lines,
    min(bar_time) FILTER (reason IS NULL) AS first_bar_time,
    max(bar_time) FILTER (reason IS NULL) AS last_bar_time
FROM checked_lines
GROUP BY file_path
