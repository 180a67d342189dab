-- Shapes that ran on a backend's hostgroup in the minute up to the cycle in which it was shunned.
WITH d AS (
    SELECT DISTINCT d.*
    FROM query_digests d
    WHERE count_star IS NOT NULL AND EXISTS (
        SELECT 1 FROM scrape_log s
        WHERE s.instance = d.instance AND s.scrape_id = d.scrape_id AND s.connect_ok AND s.pool_ok AND s.digest_ok
    )
),
o AS (
    SELECT *, LAG(count_star) OVER w AS prev_count, LAG(sum_time) OVER w AS prev_time
    FROM d
    WINDOW w AS (PARTITION BY instance, hostgroup, schemaname, username, digest ORDER BY scrape_id)
),
g AS (
    SELECT instance, hostgroup, schemaname, username, digest, scrape_id, digest_text,
        CASE WHEN count_star < prev_count OR sum_time < prev_time THEN count_star ELSE count_star - prev_count END AS n,
        CASE WHEN count_star < prev_count OR sum_time < prev_time THEN sum_time ELSE sum_time - prev_time END AS us
    FROM o
    WHERE prev_count IS NOT NULL
),
c AS (
    SELECT DISTINCT instance, hostgroup, srv_host, srv_port, scrape_id, status
    FROM conn_pool p
    WHERE EXISTS (
        SELECT 1 FROM scrape_log s
        WHERE s.instance = p.instance AND s.scrape_id = p.scrape_id AND s.connect_ok AND s.pool_ok
    )
),
e AS (
    SELECT *, LAG(status) OVER (PARTITION BY instance, hostgroup, srv_host, srv_port ORDER BY scrape_id) AS prev_status
    FROM c
)
SELECT e.instance, e.hostgroup, srv_host, srv_port, e.scrape_id,
    ROW_NUMBER() OVER (
        PARTITION BY e.instance, e.hostgroup, srv_host, srv_port, e.scrape_id ORDER BY SUM(us) DESC, digest
    ) AS rank,
    digest, SUM(n)::BIGINT AS executions, SUM(us)::BIGINT AS time_us
FROM e JOIN g ON e.instance = g.instance AND e.hostgroup = g.hostgroup
    AND g.scrape_id > e.scrape_id - 60000 AND g.scrape_id <= e.scrape_id
WHERE e.status = 'SHUNNED' AND e.prev_status <> 'SHUNNED'
GROUP BY e.instance, e.hostgroup, srv_host, srv_port, e.scrape_id, digest
HAVING SUM(n) > 0
