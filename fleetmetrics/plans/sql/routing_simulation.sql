-- Load per hostgroup as recorded, and if locking reads went to writers and other reads to readers.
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
v AS (
    SELECT g.*, (SELECT MAX(m.scrape_id) FROM repl_hostgroups m WHERE m.instance = g.instance AND m.scrape_id <= g.scrape_id) AS version,
        CASE
            WHEN translate(digest_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%for update' THEN 'writer'
            WHEN translate(digest_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE 'select%' THEN 'reader'
        END AS role
    FROM g
),
p AS (
    SELECT v.instance, v.hostgroup, v.n, v.us, COALESCE(CASE role
        WHEN 'writer' THEN (
            SELECT MIN(writer_hostgroup) FROM repl_hostgroups m
            WHERE m.instance = v.instance AND m.scrape_id = v.version AND v.hostgroup IN (writer_hostgroup, reader_hostgroup))
        WHEN 'reader' THEN (
            SELECT ARG_MIN(reader_hostgroup, writer_hostgroup) FROM repl_hostgroups m
            WHERE m.instance = v.instance AND m.scrape_id = v.version AND v.hostgroup IN (writer_hostgroup, reader_hostgroup))
        END, v.hostgroup) AS target
    FROM v
)
SELECT instance, hostgroup, SUM(a)::BIGINT AS executions, SUM(b)::BIGINT AS time_us, SUM(c)::BIGINT AS new_executions, SUM(d)::BIGINT AS new_time_us
FROM (
    SELECT instance, hostgroup, n AS a, us AS b, 0 AS c, 0 AS d FROM p
    UNION ALL SELECT instance, target, 0, 0, n, us FROM p
)
GROUP BY instance, hostgroup
HAVING SUM(a) + SUM(b) + SUM(c) + SUM(d) > 0
