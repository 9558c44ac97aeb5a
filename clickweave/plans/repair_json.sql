WITH {repair}
SELECT row_no,
    CASE status WHEN 'valid' THEN json_column WHEN 'repaired' THEN fixed END AS json_text,
    status
FROM repaired
