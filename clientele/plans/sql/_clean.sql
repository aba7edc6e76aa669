-- Clean lines: customer, date and a positive non-NaN amount; exact copies once.
clean AS (
  SELECT DISTINCT * FROM order_lines
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND sales IS NOT NULL
    AND NOT isnan(sales) AND sales > 0
)
