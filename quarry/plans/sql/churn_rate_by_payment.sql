-- with: subscribers
SELECT payment_method, count(*)::BIGINT AS customers, avg(churn_flag) AS churn_rate
FROM subs WHERE payment_method IS NOT NULL GROUP BY 1 ORDER BY churn_rate DESC, payment_method
