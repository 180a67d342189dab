-- Minutes in which a shape ran over three times as often per second as in its median minute.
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
t AS (
    SELECT instance, scrape_id,
        scrape_id - LAG(scrape_id) OVER (PARTITION BY instance ORDER BY scrape_id) AS ms
    FROM (SELECT DISTINCT instance, scrape_id FROM scrape_log WHERE connect_ok AND pool_ok AND digest_ok)
),
w AS (
    SELECT instance, scrape_id // 60000 * 60000 AS window_start, SUM(ms) / 1000 AS seconds
    FROM t GROUP BY ALL HAVING SUM(ms) > 0
),
x AS (
    SELECT instance, scrape_id // 60000 * 60000 AS window_start, digest, SUM(n)::BIGINT AS executions FROM g GROUP BY ALL
),
r AS (
    SELECT w.instance, w.window_start, d.digest, COALESCE(x.executions, 0) AS executions,
        COALESCE(x.executions, 0) / w.seconds AS rate
    FROM w JOIN (SELECT DISTINCT instance, digest FROM x) d ON w.instance = d.instance
    LEFT JOIN x ON x.instance = w.instance AND x.window_start = w.window_start AND x.digest = d.digest
),
u AS (
    SELECT instance, digest, MEDIAN(rate) AS usual_rate FROM r GROUP BY ALL
)
SELECT instance, window_start, digest, executions, rate, usual_rate
FROM r JOIN u USING (instance, digest)
WHERE executions >= 100 AND rate > 3 * usual_rate
