-- Each digest entry's gated row with the greatest scrape_id.
WITH d AS (
    SELECT DISTINCT d.*
    FROM query_digests d
    WHERE EXISTS (
        SELECT 1 FROM scrape_log s
        WHERE s.instance = d.instance AND s.scrape_id = d.scrape_id AND s.connect_ok AND s.pool_ok AND s.digest_ok
    )
),
r AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY instance, hostgroup, schemaname, username, digest ORDER BY scrape_id DESC) AS n
    FROM d
)
SELECT instance, hostgroup, schemaname, username, digest, scrape_id, digest_text, count_star, first_seen,
    last_seen, sum_time, min_time, max_time
FROM r WHERE n = 1
