-- Per cycle, gated and labelled digest rows merged by label, schema, digest and text.
WITH d AS (
    SELECT DISTINCT d.*
    FROM query_digests d
    WHERE EXISTS (
        SELECT 1 FROM scrape_log s
        WHERE s.instance = d.instance AND s.scrape_id = d.scrape_id AND s.connect_ok AND s.pool_ok AND s.digest_ok
    )
),
v AS (
    SELECT d.*,
        (SELECT MAX(r.scrape_id) FROM repl_hostgroups r
         WHERE r.instance = d.instance AND r.scrape_id <= d.scrape_id) AS version
    FROM d
),
l AS (
    SELECT v.*, COALESCE(r.comment, CAST(v.hostgroup AS VARCHAR)) AS label
    FROM v
    LEFT JOIN repl_hostgroups r
        ON r.instance = v.instance AND r.scrape_id = v.version
       AND (r.writer_hostgroup = v.hostgroup OR r.reader_hostgroup = v.hostgroup)
)
SELECT instance, scrape_id, label AS hostgroup, schemaname, digest, digest_text,
    SUM(count_star) AS count_star, MIN(min_time) AS min_time, MAX(max_time) AS max_time,
    COUNT(*) AS members
FROM l
GROUP BY instance, scrape_id, label, schemaname, digest, digest_text
