-- Eight samples per labelled pool report row; identical samples count once.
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
),
report AS (
    SELECT v.instance, v.scrape_id, v.row_seq, COALESCE(r.comment, CAST(v.hostgroup AS VARCHAR)) AS hostgroup,
        v.srv_host, CAST(v.srv_port AS VARCHAR) AS srv_port, v.status,
        CAST(v.ConnERR AS DOUBLE) AS proxysql_conn_error, CAST(v.ConnOK AS DOUBLE) AS proxysql_conn_ok,
        CAST(v.ConnUsed AS DOUBLE) AS proxysql_conn_used, CAST(v.ConnFree AS DOUBLE) AS proxysql_conn_free,
        CAST(v.Queries AS DOUBLE) AS proxysql_queries, CAST(v.Bytes_data_sent AS DOUBLE) AS proxysql_sent_bytes,
        CAST(v.Bytes_data_recv AS DOUBLE) AS proxysql_recv_bytes, CAST(v.Latency_us AS DOUBLE) AS proxysql_latency_ns
    FROM v
    LEFT JOIN repl_hostgroups r
        ON r.instance = v.instance AND r.scrape_id = v.version
       AND (r.writer_hostgroup = v.hostgroup OR r.reader_hostgroup = v.hostgroup)
)
SELECT DISTINCT instance, scrape_id, row_seq, metric, hostgroup, srv_host, srv_port, status, value
FROM report
UNPIVOT (value FOR metric IN (
    proxysql_conn_error, proxysql_conn_ok, proxysql_conn_used, proxysql_conn_free,
    proxysql_queries, proxysql_sent_bytes, proxysql_recv_bytes, proxysql_latency_ns
))
