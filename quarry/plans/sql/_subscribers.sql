raw AS (SELECT DISTINCT * FROM subscribers),
subs AS (
  SELECT customer_id, contract, internet_service, payment_method, online_security, tech_support, paperless_billing,
         senior_citizen, partner, dependents, tenure, monthly_charges,
         try_cast(regexp_replace(total_charges, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) AS total_charges,
         CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END AS churn_flag
  FROM raw
  WHERE regexp_full_match(regexp_replace(total_charges, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)'))
