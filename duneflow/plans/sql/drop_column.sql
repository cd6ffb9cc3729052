SELECT o.order_id, o.customer_id, c.country, o.product, o.amount, o.order_date FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
