"""Reference SQL (DuckDB dialect) stating what some fetch-log jobs return."""

FETCH_HEALTH_DAILY_SQL = """
WITH f AS (
  SELECT DISTINCT fetch_id, source, CAST(timezone('UTC', fetched_at) AS DATE) AS day, url, status,
         (status = 200 AND body IS NOT NULL) AS ok,
         CASE WHEN status = 200 AND body IS NOT NULL THEN octet_length(body) END AS bytes
  FROM fetch_log)
SELECT source, day, count(*) AS fetches, count(*) FILTER (WHERE ok) AS ok,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS http_errors,
       count(*) FILTER (WHERE status IS NULL) AS timeouts,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS ok_bytes, count(DISTINCT url) AS urls
FROM f GROUP BY source, day
"""

UNCHANGED_PAYLOADS_SQL = """
WITH f AS (SELECT DISTINCT fetch_id, url, fetched_at, body FROM fetch_log WHERE status = 200 AND body IS NOT NULL),
c AS (
  SELECT fetch_id, url, fetched_at, CAST(octet_length(body) AS BIGINT) AS bytes,
         (lag(body) OVER w IS NULL OR lag(body) OVER w <> body) AS changed
  FROM f WINDOW w AS (PARTITION BY url ORDER BY fetched_at, fetch_id))
SELECT fetch_id, url, fetched_at, bytes, changed,
       sum(CAST(changed AS BIGINT)) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
FROM c
"""
