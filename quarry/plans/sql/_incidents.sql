ev AS (SELECT DISTINCT log_id, date, time, day, station, code, min_delay, line FROM delay_log),
codes AS (
  SELECT code_id, upper(regexp_replace(code, '[\s\p{Z}]+', '', 'g')) AS code,
         regexp_replace(
           regexp_replace(
             replace(replace(description, chr(226) || chr(128) || chr(147), '-'), chr(8211), '-'),
             chr(226) || chr(128) || '.', '', 'gs'),
           '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS description
  FROM delay_codes),
lookup AS (SELECT code, description FROM codes QUALIFY row_number() OVER (PARTITION BY code ORDER BY code_id) = 1),
kept AS (
  SELECT *, upper(regexp_replace(line, '[\s\p{Z}]+', '', 'g')) AS line_code,
         split_part(time, ':', 1) AS hour_text
  FROM ev),
inc AS (
  SELECT log_id,
    CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(date, '%Y-%m-%d')::DATE
         WHEN regexp_full_match(date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(date, '%m/%d/%Y')::DATE END AS event_date,
    CASE WHEN strpos(time, ':') > 0 AND regexp_full_match(hour_text, '\s*[+-]?\d+\s*')
              AND try_cast(trim(hour_text) AS INTEGER) BETWEEN 0 AND 23
         THEN try_cast(trim(hour_text) AS INTEGER) END AS hour,
    day, line_code AS line,
    regexp_replace(regexp_replace(upper(station), '[\s\p{Z}]+(?:STATION|BD STATION|YUS STATION|TO .*)$', '', 's'),
                   '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS station_clean,
    upper(regexp_replace(code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS code,
    min_delay
  FROM kept WHERE line_code IN ('YU', 'BD', 'SHP', 'SRT') AND min_delay > 0),
incidents AS (
  SELECT i.log_id, i.event_date, i.hour, i.day, i.line, i.station_clean, i.code, l.description, i.min_delay
  FROM inc i LEFT JOIN lookup l USING (code))
