-- with: retail
SELECT * FROM customers
