"""Reference SQL (DuckDB dialect) stating what some message reports return."""

LATE_MESSAGE_REPORT_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM county_messages),
h AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts
  FROM m)
SELECT topic, "partition", "offset", "timestamp", high_ts, epoch_us(high_ts) - epoch_us("timestamp") AS lateness_us
FROM h WHERE epoch_us(high_ts) - epoch_us("timestamp") > 3600000000
"""
