-- Digests with at least one per cent of all executions in the fleet's latest completed digest snapshots (exact shares).
WITH latest AS (
    SELECT instance, MAX(scrape_id) AS scrape_id FROM scrape_log
    WHERE connect_ok AND pool_ok AND digest_ok GROUP BY instance
),
d AS (
    SELECT DISTINCT d.* FROM query_digests d JOIN latest USING (instance, scrape_id)
    WHERE count_star IS NOT NULL
),
g AS (SELECT digest, SUM(count_star) AS executions FROM d GROUP BY digest),
t AS (SELECT SUM(count_star) AS total FROM d)
SELECT digest, CAST(executions AS DOUBLE) / total AS share
FROM g, t
WHERE total > 0 AND CAST(executions AS DOUBLE) / total >= 0.01
