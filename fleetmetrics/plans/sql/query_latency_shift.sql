-- Mean time of each shape in an instance's last five minutes against the time before.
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
last AS (
    SELECT instance, MAX(scrape_id) AS l FROM scrape_log WHERE connect_ok AND pool_ok AND digest_ok GROUP BY instance
),
p AS (
    SELECT instance, digest, scrape_id > l - 300000 AS recent, SUM(n)::BIGINT AS n, SUM(us)::BIGINT AS us
    FROM g JOIN last USING (instance)
    GROUP BY ALL
)
SELECT r.instance, r.digest, r.n AS recent_executions, e.n AS earlier_executions,
    r.us / r.n AS recent_mean_us, e.us / e.n AS earlier_mean_us, (r.us / r.n) / NULLIF(e.us / e.n, 0) AS ratio
FROM p r JOIN p e ON r.instance = e.instance AND r.digest = e.digest AND r.recent AND NOT e.recent
WHERE r.n > 0 AND e.n > 0
