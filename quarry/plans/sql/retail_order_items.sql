-- with: retail
SELECT * FROM items
