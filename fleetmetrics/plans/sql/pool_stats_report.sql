-- Gated, decodable pool rows with the hostgroup replaced by its replication label.
WITH p AS (
    SELECT DISTINCT p.*
    FROM conn_pool p
    WHERE EXISTS (
        SELECT 1 FROM scrape_log s
        WHERE s.instance = p.instance AND s.scrape_id = p.scrape_id AND s.connect_ok AND s.pool_ok
    )
    AND ConnUsed IS NOT NULL AND ConnFree IS NOT NULL AND ConnOK IS NOT NULL AND ConnERR IS NOT NULL
    AND MaxConnUsed IS NOT NULL AND Queries IS NOT NULL AND Queries_GTID_sync IS NOT NULL
    AND Bytes_data_sent IS NOT NULL AND Bytes_data_recv IS NOT NULL AND Latency_us IS NOT NULL
),
v AS (
    SELECT p.*,
        (SELECT MAX(r.scrape_id) FROM repl_hostgroups r
         WHERE r.instance = p.instance AND r.scrape_id <= p.scrape_id) AS version
    FROM p
)
SELECT v.instance, v.scrape_id, v.row_seq,
    COALESCE(r.comment, CAST(v.hostgroup AS VARCHAR)) AS hostgroup,
    v.srv_host, v.srv_port, v.status, v.ConnUsed, v.ConnFree, v.ConnOK, v.ConnERR, v.MaxConnUsed,
    v.Queries, v.Queries_GTID_sync, v.Bytes_data_sent, v.Bytes_data_recv, v.Latency_us
FROM v
LEFT JOIN repl_hostgroups r
    ON r.instance = v.instance AND r.scrape_id = v.version
   AND (r.writer_hostgroup = v.hostgroup OR r.reader_hostgroup = v.hostgroup)
