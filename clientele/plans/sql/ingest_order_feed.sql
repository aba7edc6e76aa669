WITH {feed},
win AS (
  SELECT * FROM typed WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY batch_id DESC, line_no DESC) = 1
)
SELECT o.* FROM order_lines o WHERE o.row_id NOT IN (SELECT row_id FROM win)
UNION ALL
SELECT row_id, order_id, order_date, ship_date, t_ship_mode, customer_id, t_customer_name, t_segment, t_country, t_city,
       t_state, t_postal_code, t_region, t_product_id, t_category, t_sub_category, t_product_name, sales, quantity,
       discount, profit, received_at
FROM win
