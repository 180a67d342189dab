-- Mean execution time per labelled group in each instance's latest completed digest snapshot.
WITH latest AS (
    SELECT instance, MAX(scrape_id) AS scrape_id FROM scrape_log
    WHERE connect_ok AND pool_ok AND digest_ok GROUP BY instance
),
d AS (
    SELECT DISTINCT d.* FROM query_digests d JOIN latest USING (instance, scrape_id)
    WHERE count_star IS NOT NULL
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
    SUM(count_star) AS executions, SUM(sum_time) AS total_time_us,
    CASE WHEN SUM(count_star) = 0 THEN NULL ELSE CAST(SUM(sum_time) AS DOUBLE) / SUM(count_star) END AS mean_time_us
FROM l
GROUP BY instance, scrape_id, label, schemaname, digest, digest_text
