-- Every order row, written once.
SELECT order_id, customer_id, product, amount, order_date FROM shop_orders
