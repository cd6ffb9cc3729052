SELECT order_id, customer_id, product, amount AS order_value, order_date AS booked_on FROM shop_orders
