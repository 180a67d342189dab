-- Distinct pool rows with a NULL field, naming the first one in decode order.
WITH p AS (
    SELECT DISTINCT *,
        CASE
            WHEN hostgroup IS NULL THEN 'hostgroup'
            WHEN srv_host IS NULL THEN 'srv_host'
            WHEN srv_port IS NULL THEN 'srv_port'
            WHEN status IS NULL THEN 'status'
            WHEN ConnUsed IS NULL THEN 'ConnUsed'
            WHEN ConnFree IS NULL THEN 'ConnFree'
            WHEN ConnOK IS NULL THEN 'ConnOK'
            WHEN ConnERR IS NULL THEN 'ConnERR'
            WHEN MaxConnUsed IS NULL THEN 'MaxConnUsed'
            WHEN Queries IS NULL THEN 'Queries'
            WHEN Queries_GTID_sync IS NULL THEN 'Queries_GTID_sync'
            WHEN Bytes_data_sent IS NULL THEN 'Bytes_data_sent'
            WHEN Bytes_data_recv IS NULL THEN 'Bytes_data_recv'
            WHEN Latency_us IS NULL THEN 'Latency_us'
        END AS bad_column
    FROM conn_pool
)
SELECT * FROM p WHERE bad_column IS NOT NULL
