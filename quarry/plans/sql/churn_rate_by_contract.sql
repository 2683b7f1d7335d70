-- with: subscribers
SELECT contract, count(*)::BIGINT AS customers, avg(churn_flag) AS churn_rate
FROM subs WHERE contract IS NOT NULL GROUP BY 1 ORDER BY churn_rate DESC, contract
