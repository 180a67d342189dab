-- Executions of each digest entry between consecutive gated rows with a count; a smaller count is a restart.
WITH d AS (
    SELECT DISTINCT d.*
    FROM query_digests d
    WHERE EXISTS (
        SELECT 1 FROM scrape_log s
        WHERE s.instance = d.instance AND s.scrape_id = d.scrape_id AND s.connect_ok AND s.pool_ok AND s.digest_ok
    )
    AND count_star IS NOT NULL
),
o AS (
    SELECT instance, hostgroup, schemaname, username, digest, scrape_id, count_star,
        LAG(scrape_id) OVER w AS prev_scrape_id, LAG(count_star) OVER w AS prev_count
    FROM d
    WINDOW w AS (PARTITION BY instance, hostgroup, schemaname, username, digest ORDER BY scrape_id)
)
SELECT instance, hostgroup, schemaname, username, digest, prev_scrape_id, scrape_id,
    CASE WHEN count_star < prev_count THEN count_star ELSE count_star - prev_count END AS executions
FROM o
WHERE prev_scrape_id IS NOT NULL
