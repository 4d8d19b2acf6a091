-- Log lines with their JSON object, which is null if the line is anything else.
SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS doc
FROM log_lines
