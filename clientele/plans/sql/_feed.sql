-- Distinct feed lines with trimmed text (null when missing), typed fields, first failure reason and validity.
fl AS (
  SELECT * FROM line_feed QUALIFY row_number() OVER (PARTITION BY batch_id, line_no ORDER BY batch_id) = 1
),
ft AS (
  SELECT batch_id, file_name, line_no, received_at,
    nullif(nullif(trim(row_id), ''), 'NA') AS t_row_id, nullif(nullif(trim(order_id), ''), 'NA') AS t_order_id,
    nullif(nullif(trim(order_date), ''), 'NA') AS t_order_date, nullif(nullif(trim(ship_date), ''), 'NA') AS t_ship_date,
    nullif(nullif(trim(ship_mode), ''), 'NA') AS t_ship_mode, nullif(nullif(trim(customer_id), ''), 'NA') AS t_customer_id,
    nullif(nullif(trim(customer_name), ''), 'NA') AS t_customer_name, nullif(nullif(trim(segment), ''), 'NA') AS t_segment,
    nullif(nullif(trim(country), ''), 'NA') AS t_country, nullif(nullif(trim(city), ''), 'NA') AS t_city,
    nullif(nullif(trim(state), ''), 'NA') AS t_state, nullif(nullif(trim(postal_code), ''), 'NA') AS t_postal_code,
    nullif(nullif(trim(region), ''), 'NA') AS t_region, nullif(nullif(trim(product_id), ''), 'NA') AS t_product_id,
    nullif(nullif(trim(category), ''), 'NA') AS t_category, nullif(nullif(trim(sub_category), ''), 'NA') AS t_sub_category,
    nullif(nullif(trim(product_name), ''), 'NA') AS t_product_name, nullif(nullif(trim(sales), ''), 'NA') AS t_sales,
    nullif(nullif(trim(quantity), ''), 'NA') AS t_quantity, nullif(nullif(trim(discount), ''), 'NA') AS t_discount,
    nullif(nullif(trim(profit), ''), 'NA') AS t_profit
  FROM fl
),
fp AS (
  SELECT *,
    CASE WHEN regexp_matches(t_row_id, '^[+-]?[0-9]+$') THEN try_cast(t_row_id AS BIGINT) END AS row_id,
    t_order_id AS order_id, t_customer_id AS customer_id,
    CASE WHEN regexp_matches(t_order_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
           THEN try_cast(regexp_extract(t_order_date, '/([0-9]{4})$', 1) || '-' || lpad(regexp_extract(t_order_date, '^([0-9]{1,2})/', 1), 2, '0')
                         || '-' || lpad(regexp_extract(t_order_date, '^[0-9]{1,2}/([0-9]{1,2})/', 1), 2, '0') AS TIMESTAMP)
         WHEN regexp_matches(t_order_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
           THEN try_cast(t_order_date AS TIMESTAMP) END AS order_date,
    CASE WHEN regexp_matches(t_ship_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
           THEN try_cast(regexp_extract(t_ship_date, '/([0-9]{4})$', 1) || '-' || lpad(regexp_extract(t_ship_date, '^([0-9]{1,2})/', 1), 2, '0')
                         || '-' || lpad(regexp_extract(t_ship_date, '^[0-9]{1,2}/([0-9]{1,2})/', 1), 2, '0') AS TIMESTAMP)
         WHEN regexp_matches(t_ship_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
           THEN try_cast(t_ship_date AS TIMESTAMP) END AS ship_date,
    CASE WHEN regexp_matches(t_sales, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN try_cast(t_sales AS DOUBLE) END AS sales,
    CASE WHEN regexp_matches(t_quantity, '^[+-]?[0-9]+$') THEN try_cast(t_quantity AS INTEGER) END AS quantity,
    CASE WHEN regexp_matches(t_discount, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN try_cast(t_discount AS DOUBLE) END AS discount,
    CASE WHEN regexp_matches(t_profit, '^[+-]?[0-9]+(\.[0-9]+)?$') THEN try_cast(t_profit AS DOUBLE) END AS profit
  FROM ft
),
typed AS (
  SELECT *, CASE
      WHEN t_row_id IS NULL THEN 'missing_row_id' WHEN row_id IS NULL THEN 'bad_row_id'
      WHEN t_customer_id IS NULL THEN 'missing_customer_id'
      WHEN t_order_date IS NULL THEN 'missing_order_date' WHEN order_date IS NULL THEN 'bad_order_date'
      WHEN t_ship_date IS NOT NULL AND ship_date IS NULL THEN 'bad_ship_date'
      WHEN t_sales IS NULL THEN 'missing_sales' WHEN sales IS NULL THEN 'bad_sales'
      WHEN t_quantity IS NOT NULL AND quantity IS NULL THEN 'bad_quantity'
      WHEN t_discount IS NOT NULL AND discount IS NULL THEN 'bad_discount'
      WHEN t_profit IS NOT NULL AND profit IS NULL THEN 'bad_profit' END AS reason
  FROM fp
)
