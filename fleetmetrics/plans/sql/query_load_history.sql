-- Cost of each shape per instance and five-minute window, from the growth of both running totals.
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
l AS (
    SELECT instance, scrape_id // 300000 * 300000 AS window_start, schemaname, digest,
        MAX(digest_text) AS digest_text, SUM(n)::BIGINT AS executions, SUM(us)::BIGINT AS time_us
    FROM g
    GROUP BY ALL
    HAVING SUM(n) > 0
)
SELECT *, time_us / executions AS mean_time_us,
    time_us / NULLIF(SUM(time_us) OVER (PARTITION BY instance, window_start), 0) AS time_share
FROM l
