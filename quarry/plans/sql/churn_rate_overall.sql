-- with: subscribers
SELECT count(*)::BIGINT AS customers, sum(churn_flag)::BIGINT AS churned, avg(churn_flag) AS churn_rate FROM subs
