-- Every order row, published unchanged.
SELECT order_id, customer_id, product, amount, order_date FROM shop_orders
