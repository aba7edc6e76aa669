SELECT column_name, nulls FROM (
  SELECT 'row_id' AS column_name, count(*) FILTER (WHERE row_id IS NULL) AS nulls FROM order_lines UNION ALL
  SELECT 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_lines UNION ALL
  SELECT 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM order_lines UNION ALL
  SELECT 'ship_date', count(*) FILTER (WHERE ship_date IS NULL) FROM order_lines UNION ALL
  SELECT 'ship_mode', count(*) FILTER (WHERE ship_mode IS NULL) FROM order_lines UNION ALL
  SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM order_lines UNION ALL
  SELECT 'customer_name', count(*) FILTER (WHERE customer_name IS NULL) FROM order_lines UNION ALL
  SELECT 'segment', count(*) FILTER (WHERE segment IS NULL) FROM order_lines UNION ALL
  SELECT 'country', count(*) FILTER (WHERE country IS NULL) FROM order_lines UNION ALL
  SELECT 'city', count(*) FILTER (WHERE city IS NULL) FROM order_lines UNION ALL
  SELECT 'state', count(*) FILTER (WHERE state IS NULL) FROM order_lines UNION ALL
  SELECT 'postal_code', count(*) FILTER (WHERE postal_code IS NULL) FROM order_lines UNION ALL
  SELECT 'region', count(*) FILTER (WHERE region IS NULL) FROM order_lines UNION ALL
  SELECT 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM order_lines UNION ALL
  SELECT 'category', count(*) FILTER (WHERE category IS NULL) FROM order_lines UNION ALL
  SELECT 'sub_category', count(*) FILTER (WHERE sub_category IS NULL) FROM order_lines UNION ALL
  SELECT 'product_name', count(*) FILTER (WHERE product_name IS NULL) FROM order_lines UNION ALL
  SELECT 'sales', count(*) FILTER (WHERE sales IS NULL OR isnan(sales)) FROM order_lines UNION ALL
  SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM order_lines UNION ALL
  SELECT 'discount', count(*) FILTER (WHERE discount IS NULL OR isnan(discount)) FROM order_lines UNION ALL
  SELECT 'profit', count(*) FILTER (WHERE profit IS NULL OR isnan(profit)) FROM order_lines UNION ALL
  SELECT 'batch_ts', count(*) FILTER (WHERE batch_ts IS NULL) FROM order_lines
)
