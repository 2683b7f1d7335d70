-- with: retail
SELECT * FROM orders
