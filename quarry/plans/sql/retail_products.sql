-- with: retail
SELECT * FROM products
