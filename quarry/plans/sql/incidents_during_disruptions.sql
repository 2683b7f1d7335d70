-- with: incidents
spans AS (
  SELECT i.log_id, i.line, i.min_delay,
         i.event_date + (trim(e.time) || ':00')::TIME AS t0,
         i.event_date + (trim(e.time) || ':00')::TIME + to_minutes(i.min_delay) AS t1
  FROM incidents i JOIN ev e USING (log_id)
  WHERE i.event_date IS NOT NULL AND regexp_full_match(trim(e.time), '([01]?[0-9]|2[0-3]):[0-5][0-9]')),
marked AS (
  SELECT *, CASE WHEN t0 <= max(t1) OVER (PARTITION BY line ORDER BY t0, log_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens
  FROM spans),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY line ORDER BY t0, log_id ROWS UNBOUNDED PRECEDING) AS span FROM marked),
disrupted AS (SELECT line, min(t0) AS started, max(t1) AS ended FROM numbered GROUP BY line, span)
SELECT s.log_id, s.line, d.line AS other_line, d.started AS disruption_started, date_diff('minute', d.started, s.t0) AS lag_min,
       date_diff('minute', greatest(d.started, s.t0), least(d.ended, s.t1)) AS overlap_min
FROM spans s JOIN disrupted d ON s.line <> d.line AND s.t0 < d.ended AND d.started < s.t1
