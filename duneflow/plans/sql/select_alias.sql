SELECT c.email AS recipient, c.name AS salutation, o.product FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
