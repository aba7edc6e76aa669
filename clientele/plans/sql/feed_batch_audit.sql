WITH {feed},
known AS (SELECT DISTINCT row_id FROM order_lines),
rows_ AS (SELECT batch_id, count(*) AS n, max(file_name) AS file_name, max(received_at) AS received_at FROM line_feed GROUP BY 1),
per AS (
  SELECT t.batch_id, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
         count(*) FILTER (WHERE reason IS NOT NULL) AS invalid_lines,
         count(*) FILTER (WHERE reason IS NULL AND k.row_id IS NOT NULL) AS corrections,
         count(*) FILTER (WHERE reason IS NULL AND k.row_id IS NULL) AS new_lines
  FROM typed t LEFT JOIN known k ON t.row_id = k.row_id GROUP BY 1
)
SELECT r.batch_id, r.file_name, r.received_at, p.lines, r.n - p.lines AS repeated_rows, p.valid_lines, p.invalid_lines,
       p.corrections, p.new_lines
FROM rows_ r JOIN per p USING (batch_id)
