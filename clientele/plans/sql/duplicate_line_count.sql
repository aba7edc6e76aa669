SELECT (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS duplicate_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS distinct_rows
