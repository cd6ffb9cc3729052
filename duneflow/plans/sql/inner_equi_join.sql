SELECT o.order_id, c.country, o.amount FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
