-- Gated snapshot rows whose hostgroup the map in force does not name, per source, instance and hostgroup.
WITH p AS (
    SELECT DISTINCT p.* FROM conn_pool p
    WHERE EXISTS (SELECT 1 FROM scrape_log s WHERE s.instance = p.instance AND s.scrape_id = p.scrape_id
                  AND s.connect_ok AND s.pool_ok)
),
d AS (
    SELECT DISTINCT d.* FROM query_digests d
    WHERE EXISTS (SELECT 1 FROM scrape_log s WHERE s.instance = d.instance AND s.scrape_id = d.scrape_id
                  AND s.connect_ok AND s.pool_ok AND s.digest_ok)
),
facts AS (
    SELECT 'conn_pool' AS source, instance, scrape_id, hostgroup, hash(p) AS row_hash FROM p
    UNION ALL
    SELECT 'query_digests' AS source, instance, scrape_id, hostgroup, hash(d) AS row_hash FROM d
),
v AS (
    SELECT f.*,
        (SELECT MAX(r.scrape_id) FROM repl_hostgroups r
         WHERE r.instance = f.instance AND r.scrape_id <= f.scrape_id) AS version
    FROM facts f
),
u AS (
    SELECT * FROM v
    WHERE NOT EXISTS (
        SELECT 1 FROM repl_hostgroups r
        WHERE r.instance = v.instance AND r.scrape_id = v.version
          AND (r.writer_hostgroup = v.hostgroup OR r.reader_hostgroup = v.hostgroup)
    )
)
SELECT source, instance, hostgroup, MIN(scrape_id) AS first_scrape_id, MAX(scrape_id) AS last_scrape_id,
    COUNT(*) AS rows
FROM u
GROUP BY source, instance, hostgroup
