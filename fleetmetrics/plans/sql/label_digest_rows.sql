-- Every distinct digest row once per map row of the version in force naming its hostgroup, or once unmatched.
WITH d AS (SELECT DISTINCT * FROM query_digests),
v AS (
    SELECT d.*,
        (SELECT MAX(r.scrape_id) FROM repl_hostgroups r
         WHERE r.instance = d.instance AND r.scrape_id <= d.scrape_id) AS version
    FROM d
)
SELECT v.* EXCLUDE (version), COALESCE(r.comment, CAST(v.hostgroup AS VARCHAR)) AS label
FROM v
LEFT JOIN repl_hostgroups r
    ON r.instance = v.instance AND r.scrape_id = v.version
   AND (r.writer_hostgroup = v.hostgroup OR r.reader_hostgroup = v.hostgroup)
