-- Status changes of each backend entry between its consecutive gated pool rows.
WITH p AS (
    SELECT DISTINCT p.*
    FROM conn_pool p
    WHERE EXISTS (
        SELECT 1 FROM scrape_log s
        WHERE s.instance = p.instance AND s.scrape_id = p.scrape_id AND s.connect_ok AND s.pool_ok
    )
),
o AS (
    SELECT instance, hostgroup, srv_host, srv_port, scrape_id, status,
        LAG(scrape_id) OVER w AS prev_scrape_id,
        LAG(status) OVER w AS prev_status
    FROM p
    WINDOW w AS (PARTITION BY instance, hostgroup, srv_host, srv_port ORDER BY scrape_id)
)
SELECT instance, hostgroup, srv_host, srv_port, prev_scrape_id, scrape_id, prev_status, status
FROM o
WHERE prev_scrape_id IS NOT NULL AND prev_status <> status
