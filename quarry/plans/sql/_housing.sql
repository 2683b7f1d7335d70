sheet AS (
  SELECT sheet_row, regional_district AS district, dwelling_type, has_cmhc, mortgage_5y_rate,
         CASE WHEN regexp_full_match(period, '\d{4}-\d{2}') THEN try_strptime(period || '-01', '%Y-%m-%d')::DATE END AS period,
         try_cast(replace(regexp_replace(completions, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',', '') AS DOUBLE) AS c,
         try_cast(replace(regexp_replace(under_construction, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',', '') AS DOUBLE) AS u,
         try_cast(replace(regexp_replace(mortgage_5y_rate, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ',', '') AS DOUBLE) AS r
  FROM housing_panel),
clean AS (
  SELECT sheet_row, district, dwelling_type, has_cmhc, period,
         CASE WHEN isnan(c) THEN NULL ELSE c END AS c, CASE WHEN isnan(u) THEN NULL ELSE u END AS u,
         CASE WHEN isnan(r) THEN NULL ELSE r END AS r
  FROM sheet WHERE period IS NOT NULL),
cells AS (
  SELECT district, period,
         sum(CASE WHEN dwelling_type = 'Multi-Unit' THEN coalesce(c, 0) ELSE 0 END) AS cm,
         sum(CASE WHEN dwelling_type = 'Single-Detached' THEN coalesce(c, 0) ELSE 0 END) AS cs,
         sum(CASE WHEN dwelling_type = 'Multi-Unit' THEN coalesce(u, 0) ELSE 0 END) AS um,
         sum(CASE WHEN dwelling_type = 'Single-Detached' THEN coalesce(u, 0) ELSE 0 END) AS us
  FROM clean WHERE has_cmhc = 'Yes' AND district IS NOT NULL GROUP BY 1, 2),
withtotal AS (
  SELECT * FROM cells
  UNION ALL SELECT 'All districts (Total)', period, sum(cm), sum(cs), sum(um), sum(us) FROM cells GROUP BY period),
panel AS (
  SELECT district, period, 'Total' AS target, cm + cs AS completions, um + us AS under_construction FROM withtotal
  UNION ALL SELECT district, period, 'Multi', cm, um FROM withtotal
  UNION ALL SELECT district, period, 'Single', cs, us FROM withtotal),
spans AS (SELECT district, min(period) AS lo, max(period) AS hi FROM panel GROUP BY 1),
months AS (SELECT district, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS period FROM spans),
dense AS (
  SELECT m.district, t.target, m.period, coalesce(p.completions, 0) AS completions,
         coalesce(p.under_construction, 0) AS under_construction
  FROM months m CROSS JOIN (VALUES ('Total'), ('Multi'), ('Single')) t(target)
  LEFT JOIN panel p ON p.district = m.district AND p.period = m.period AND p.target = t.target),
smooth AS (
  SELECT district, target, period,
         avg(completions) OVER w AS y, avg(under_construction) OVER w AS uc
  FROM dense WINDOW w AS (PARTITION BY district, target ORDER BY period ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
