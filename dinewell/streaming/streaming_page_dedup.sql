-- One row per distinct landed line with its earliest landing.
SELECT source_file, line_no, body, min(landed_at) AS first_landed FROM search_pages GROUP BY source_file, line_no, body
