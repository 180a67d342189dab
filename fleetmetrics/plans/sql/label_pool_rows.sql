-- Every distinct pool row once per map row of the version in force naming its hostgroup, or once unmatched.
WITH p AS (SELECT DISTINCT * FROM conn_pool),
v AS (
    SELECT p.*,
        (SELECT MAX(r.scrape_id) FROM repl_hostgroups r
         WHERE r.instance = p.instance AND r.scrape_id <= p.scrape_id) AS version
    FROM p
)
SELECT v.* EXCLUDE (version), COALESCE(r.comment, CAST(v.hostgroup AS VARCHAR)) AS label
FROM v
LEFT JOIN repl_hostgroups r
    ON r.instance = v.instance AND r.scrape_id = v.version
   AND (r.writer_hostgroup = v.hostgroup OR r.reader_hostgroup = v.hostgroup)
