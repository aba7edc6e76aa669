WITH {feed}
SELECT batch_id, line_no, file_name, reason,
  concat_ws(',', coalesce(t_row_id, ''), coalesce(t_order_id, ''), coalesce(t_order_date, ''), coalesce(t_ship_date, ''),
    coalesce(t_ship_mode, ''), coalesce(t_customer_id, ''), coalesce(t_customer_name, ''), coalesce(t_segment, ''),
    coalesce(t_country, ''), coalesce(t_city, ''), coalesce(t_state, ''), coalesce(t_postal_code, ''), coalesce(t_region, ''),
    coalesce(t_product_id, ''), coalesce(t_category, ''), coalesce(t_sub_category, ''), coalesce(t_product_name, ''),
    coalesce(t_sales, ''), coalesce(t_quantity, ''), coalesce(t_discount, ''), coalesce(t_profit, '')) AS raw_line
FROM typed WHERE reason IS NOT NULL
