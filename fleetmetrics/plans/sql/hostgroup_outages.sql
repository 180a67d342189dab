-- Runs of consecutive cycles in which a hostgroup has rows and none is ONLINE.
WITH p AS (
    SELECT DISTINCT p.*
    FROM conn_pool p
    WHERE EXISTS (
        SELECT 1 FROM scrape_log s
        WHERE s.instance = p.instance AND s.scrape_id = p.scrape_id AND s.connect_ok AND s.pool_ok
    )
),
c AS (
    SELECT instance, hostgroup, scrape_id, COUNT(*) FILTER (WHERE status = 'ONLINE') = 0 AS down FROM p GROUP BY ALL
),
n AS (
    SELECT *, ROW_NUMBER() OVER w - ROW_NUMBER() OVER (PARTITION BY instance, hostgroup, down ORDER BY scrape_id) AS run,
        LEAD(scrape_id) OVER w AS next_id
    FROM c
    WINDOW w AS (PARTITION BY instance, hostgroup ORDER BY scrape_id)
)
SELECT n.instance, n.hostgroup, MIN(n.scrape_id) AS first_scrape_id, MAX(n.scrape_id) AS last_scrape_id,
    COUNT(DISTINCT n.scrape_id) AS cycles, COUNT(DISTINCT (srv_host, srv_port)) AS backends,
    CASE WHEN BOOL_OR(next_id IS NULL) THEN NULL ELSE MAX(next_id) END AS recovered_scrape_id
FROM n JOIN p ON p.instance = n.instance AND p.hostgroup = n.hostgroup AND p.scrape_id = n.scrape_id
WHERE down
GROUP BY n.instance, n.hostgroup, run
