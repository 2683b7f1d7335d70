-- with: retail
r AS (
  SELECT row_id, sales, CASE WHEN od IS NULL AND sd IS NULL THEN 'order and ship date'
                             WHEN od IS NULL THEN 'order date' ELSE 'ship date' END AS reject_reason
  FROM (SELECT DISTINCT row_id, sales, od, sd FROM parsed) WHERE od IS NULL OR sd IS NULL)
SELECT reject_reason, count(*)::BIGINT AS lines, sum(sales::DECIMAL(18, 4))::DOUBLE AS sales
FROM r GROUP BY 1 ORDER BY lines DESC, reject_reason
