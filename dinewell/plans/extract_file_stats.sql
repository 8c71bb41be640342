-- Per extract file: lines, blank lines, badly read lines, repeated lines and distinct restaurants.
WITH split AS (
  SELECT extract_file, line_no, line, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM extract_lines
), fields AS (
  SELECT extract_file, line_no, line, f, list_transform(f, lambda x: CASE WHEN x = '\N' THEN NULL ELSE x END) AS v FROM split
), parsed AS (
  SELECT extract_file, line_no,
    TRY_CAST(v[1] AS BIGINT) AS res_id, v[2] AS name, TRY_CAST(v[3] AS INTEGER) AS country_id, v[4] AS city,
    v[5] AS address, v[6] AS locality, v[7] AS locality_verbose, v[8] AS longitude, v[9] AS latitude,
    v[10] AS cuisines, TRY_CAST(v[11] AS INTEGER) AS average_cost_for_two, v[12] AS currency,
    TRY_CAST(v[13] AS INTEGER) AS has_table_booking, TRY_CAST(v[14] AS INTEGER) AS has_online_delivery,
    TRY_CAST(v[15] AS INTEGER) AS is_delivering_now, TRY_CAST(v[16] AS INTEGER) AS switch_to_order_menu,
    TRY_CAST(v[17] AS INTEGER) AS price_range, TRY_CAST(v[18] AS DOUBLE) AS aggregate_rating, v[19] AS rating_text,
    TRY_CAST(v[20] AS BIGINT) AS votes
  FROM fields
)
, flagged AS (SELECT extract_file, line_no, line, CASE WHEN len(f) <> 20 THEN 'field_count'
            WHEN NOT list_bool_and(list_transform([1, 3, 11, 13, 14, 15, 16, 17, 18, 20], lambda i:
                   f[i] = '' OR f[i] = '\N'
                   OR (i IN (1, 20) AND regexp_full_match(f[i], ' *[+-]?[0-9]+ *') AND TRY_CAST(f[i] AS BIGINT) IS NOT NULL)
                   OR (i NOT IN (1, 18, 20) AND regexp_full_match(f[i], ' *[+-]?[0-9]+ *') AND TRY_CAST(f[i] AS INTEGER) IS NOT NULL)
                   OR (i = 18 AND regexp_full_match(f[i], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *'))))
            THEN 'bad_number' END AS reason, regexp_replace(line, '\r$', '') = '' AS blank FROM fields)
SELECT extract_file, count(*) AS lines, count(*) FILTER (WHERE blank) AS blank_lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS bad_lines,
       count(*) - count(DISTINCT (line_no, line)) AS repeated_lines,
       (SELECT count(DISTINCT p.res_id) FROM parsed p WHERE p.extract_file = flagged.extract_file) AS restaurants
FROM flagged GROUP BY extract_file
