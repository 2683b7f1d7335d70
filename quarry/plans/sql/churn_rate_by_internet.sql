-- with: subscribers
SELECT internet_service, count(*)::BIGINT AS customers, avg(churn_flag) AS churn_rate
FROM subs WHERE internet_service IS NOT NULL GROUP BY 1 ORDER BY churn_rate DESC, internet_service
