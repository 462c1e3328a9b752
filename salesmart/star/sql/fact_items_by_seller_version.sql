SELECT strftime(order_purchase_timestamp, '%Y%m%d') AS date_id, order_id, order_item_id,
    product_id, i.seller_id, version AS seller_version, price AS sales_amount, freight_value
FROM order_items i
JOIN merged_orders USING (order_id)
LEFT JOIN seller_versions v ON v.seller_id = i.seller_id
    AND order_purchase_timestamp >= coalesce(valid_from, '-infinity')
    AND order_purchase_timestamp < coalesce(valid_to, 'infinity')
WHERE order_purchase_timestamp IS NOT NULL
