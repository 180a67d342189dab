-- Snapshot cycles the stage gate drops, with the reason and their distinct row counts.
WITH log AS (SELECT DISTINCT instance, scrape_id, connect_ok, pool_ok, digest_ok FROM scrape_log),
p AS (SELECT instance, scrape_id, COUNT(*) AS rows FROM (SELECT DISTINCT * FROM conn_pool) GROUP BY instance, scrape_id),
d AS (SELECT instance, scrape_id, COUNT(*) AS rows FROM (SELECT DISTINCT * FROM query_digests) GROUP BY instance, scrape_id)
SELECT 'conn_pool' AS source, p.instance, p.scrape_id,
    CASE WHEN l.instance IS NULL THEN 'no_log' ELSE 'stage_failed' END AS reason, p.rows
FROM p LEFT JOIN log l USING (instance, scrape_id)
WHERE NOT COALESCE(l.connect_ok AND l.pool_ok, FALSE)
UNION ALL
SELECT 'query_digests' AS source, d.instance, d.scrape_id,
    CASE WHEN l.instance IS NULL THEN 'no_log' ELSE 'stage_failed' END AS reason, d.rows
FROM d LEFT JOIN log l USING (instance, scrape_id)
WHERE NOT COALESCE(l.connect_ok AND l.pool_ok AND l.digest_ok, FALSE)
