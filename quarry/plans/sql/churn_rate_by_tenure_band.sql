-- with: subscribers
b AS (
  SELECT *, CASE WHEN tenure > 0 AND tenure <= 6 THEN 1 WHEN tenure > 6 AND tenure <= 12 THEN 2
                 WHEN tenure > 12 AND tenure <= 24 THEN 3 WHEN tenure > 24 AND tenure <= 48 THEN 4
                 WHEN tenure > 48 AND tenure <= 72 THEN 5 END AS band_order FROM subs)
SELECT band_order::INTEGER AS band_order, ['0-6m', '7-12m', '13-24m', '25-48m', '49-72m'][band_order] AS tenure_band,
       count(*)::BIGINT AS customers, avg(churn_flag) AS churn_rate
FROM b WHERE band_order IS NOT NULL GROUP BY ALL ORDER BY 1
