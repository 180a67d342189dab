-- Failed cycles, lost backends, restarts and map changes of an instance, grouped where at most a minute apart.
WITH p AS (
    SELECT DISTINCT p.*
    FROM conn_pool p
    WHERE EXISTS (
        SELECT 1 FROM scrape_log s
        WHERE s.instance = p.instance AND s.scrape_id = p.scrape_id AND s.connect_ok AND s.pool_ok
    )
),
s AS (
    SELECT instance, scrape_id, status, Queries, LAG(status) OVER w AS prev_status, LAG(Queries) OVER w AS prev_queries
    FROM p
    WINDOW w AS (PARTITION BY instance, hostgroup, srv_host, srv_port ORDER BY scrape_id)
),
e AS (
    SELECT DISTINCT instance, scrape_id, 'f' AS kind, 0 AS no FROM scrape_log
    WHERE NOT (connect_ok AND COALESCE(pool_ok, FALSE) AND COALESCE(digest_ok, FALSE))
    UNION ALL SELECT instance, scrape_id, 'l', 0 FROM s WHERE prev_status = 'ONLINE' AND status <> 'ONLINE'
    UNION ALL SELECT DISTINCT instance, scrape_id, 'r', 0 FROM s WHERE Queries < prev_queries
    UNION ALL SELECT DISTINCT instance, scrape_id, 'm', 0 FROM repl_hostgroups r
    WHERE EXISTS (SELECT 1 FROM repl_hostgroups o WHERE o.instance = r.instance AND o.scrape_id < r.scrape_id)
),
g AS (
    SELECT *, COALESCE(scrape_id - LAG(scrape_id) OVER (PARTITION BY instance ORDER BY scrape_id) > 60000, TRUE) AS starts FROM e
),
i AS (
    SELECT *, SUM(starts::INT) OVER (PARTITION BY instance ORDER BY scrape_id) AS incident FROM g
)
SELECT instance, MIN(scrape_id) AS first_scrape_id, MAX(scrape_id) AS last_scrape_id,
    COUNT(*) FILTER (WHERE kind = 'f') AS failed_cycles, COUNT(*) FILTER (WHERE kind = 'l') AS backend_losses,
    COUNT(*) FILTER (WHERE kind = 'r') AS restarts, COUNT(*) FILTER (WHERE kind = 'm') AS map_changes
FROM i
GROUP BY instance, incident
