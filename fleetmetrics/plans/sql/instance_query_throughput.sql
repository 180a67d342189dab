-- Queries per second per instance and completed pool cycle, from the growth of backend query totals.
WITH p AS (
    SELECT DISTINCT p.*
    FROM conn_pool p
    WHERE EXISTS (
        SELECT 1 FROM scrape_log s
        WHERE s.instance = p.instance AND s.scrape_id = p.scrape_id AND s.connect_ok AND s.pool_ok
    )
),
o AS (
    SELECT instance, scrape_id, Queries,
        LAG(scrape_id) OVER w AS prev_scrape_id, LAG(Queries) OVER w AS p_q
    FROM p
    WINDOW w AS (PARTITION BY instance, hostgroup, srv_host, srv_port ORDER BY scrape_id)
),
d AS (
    SELECT instance, scrape_id, scrape_id - prev_scrape_id AS interval_ms,
        CASE WHEN Queries < p_q THEN Queries ELSE Queries - p_q END AS queries
    FROM o WHERE prev_scrape_id IS NOT NULL
)
SELECT instance, scrape_id, SUM(queries) AS queries,
    MAX(interval_ms) / 1000.0 AS seconds,
    SUM(queries) / (MAX(interval_ms) / 1000.0) AS qps
FROM d
WHERE queries IS NOT NULL
GROUP BY instance, scrape_id
