-- with: subscribers
months AS (SELECT contract, tenure, count(*) AS n, sum(churn_flag)::BIGINT AS churned
           FROM subs WHERE contract IS NOT NULL AND tenure IS NOT NULL GROUP BY 1, 2),
risk AS (SELECT *, (sum(n) OVER (PARTITION BY contract ORDER BY tenure DESC))::BIGINT AS at_risk FROM months)
SELECT contract, tenure, at_risk, churned, product(1 - churned / at_risk) OVER (PARTITION BY contract ORDER BY tenure) AS survival
FROM risk
