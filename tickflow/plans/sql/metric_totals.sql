-- Total value per metric name in each scrape.
WITH l AS (
  SELECT scrape_ts, instance, regexp_extract(line, '^([^{ ]*)', 1) AS name,
         TRY_CAST(string_split(line, ' ')[-1] AS DOUBLE) AS v
  FROM scrape_lines WHERE trim(line) <> '' AND NOT starts_with(line, '#')
)
SELECT scrape_ts, instance, name, SUM(v) AS total, COUNT(*)::BIGINT AS series
FROM l WHERE NOT ends_with(name, '_created') AND v IS NOT NULL AND isfinite(v)
GROUP BY scrape_ts, instance, name
