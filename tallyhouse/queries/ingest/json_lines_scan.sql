-- uses: decoded_lines
SELECT * EXCLUDE (raw_line, is_corrupt), CASE WHEN is_corrupt THEN raw_line END AS corrupt_line
FROM decoded_lines
