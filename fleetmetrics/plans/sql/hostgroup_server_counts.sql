-- Distinct backends per label and status in each instance's latest completed pool cycle.
WITH latest AS (
    SELECT instance, MAX(scrape_id) AS scrape_id FROM scrape_log
    WHERE connect_ok AND pool_ok GROUP BY instance
),
p AS (
    SELECT DISTINCT p.* FROM conn_pool p JOIN latest USING (instance, scrape_id)
    WHERE ConnUsed IS NOT NULL AND ConnFree IS NOT NULL AND ConnOK IS NOT NULL AND ConnERR IS NOT NULL
      AND MaxConnUsed IS NOT NULL AND Queries IS NOT NULL AND Queries_GTID_sync IS NOT NULL
      AND Bytes_data_sent IS NOT NULL AND Bytes_data_recv IS NOT NULL AND Latency_us IS NOT NULL
),
v AS (
    SELECT p.*,
        (SELECT MAX(r.scrape_id) FROM repl_hostgroups r
         WHERE r.instance = p.instance AND r.scrape_id <= p.scrape_id) AS version
    FROM p
),
l AS (
    SELECT DISTINCT v.instance, COALESCE(r.comment, CAST(v.hostgroup AS VARCHAR)) AS hostgroup, v.status,
        v.srv_host, v.srv_port
    FROM v
    LEFT JOIN repl_hostgroups r
        ON r.instance = v.instance AND r.scrape_id = v.version
       AND (r.writer_hostgroup = v.hostgroup OR r.reader_hostgroup = v.hostgroup)
)
SELECT instance, hostgroup, status, COUNT(*) AS backends FROM l GROUP BY instance, hostgroup, status
