SELECT file_name, line_no, line, if(line = header, 'header_repeat', fault) AS reason
FROM judged_lines
WHERE fault IS NOT NULL
