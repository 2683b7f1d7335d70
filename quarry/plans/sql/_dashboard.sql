lines AS (SELECT DISTINCT * FROM retail_extract),
dash AS (
  SELECT *, strftime(od, '%Y-%m') AS month FROM (
    SELECT *,
      CASE WHEN regexp_full_match(order_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(order_date, '%m/%d/%Y')::DATE
           WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS od
    FROM lines) WHERE od IS NOT NULL)
