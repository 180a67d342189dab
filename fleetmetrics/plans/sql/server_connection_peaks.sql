-- Greatest total of all proxies' connections to each server per minute, and the first minute that reaches it.
WITH p AS (
    SELECT DISTINCT p.*
    FROM conn_pool p
    WHERE EXISTS (
        SELECT 1 FROM scrape_log s
        WHERE s.instance = p.instance AND s.scrape_id = p.scrape_id AND s.connect_ok AND s.pool_ok
    )
),
c AS (
    SELECT srv_host, srv_port, instance, scrape_id, SUM(ConnUsed + ConnFree) AS n
    FROM p GROUP BY ALL HAVING COUNT(*) = COUNT(ConnUsed + ConnFree)
),
m AS (
    SELECT srv_host, srv_port, instance, scrape_id // 60000 * 60000 AS window_start, MAX(n) AS n FROM c GROUP BY ALL
),
t AS (
    SELECT srv_host, srv_port, window_start, SUM(n)::BIGINT AS connections, COUNT(*) AS proxies FROM m GROUP BY ALL
)
SELECT srv_host, srv_port, connections, window_start, proxies
FROM t
QUALIFY ROW_NUMBER() OVER (PARTITION BY srv_host, srv_port ORDER BY connections DESC, window_start) = 1
