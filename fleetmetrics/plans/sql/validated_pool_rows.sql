-- Distinct pool rows with no NULL field.
SELECT DISTINCT *
FROM conn_pool
WHERE instance IS NOT NULL AND scrape_id IS NOT NULL AND row_seq IS NOT NULL AND hostgroup IS NOT NULL
  AND srv_host IS NOT NULL AND srv_port IS NOT NULL AND status IS NOT NULL
  AND ConnUsed IS NOT NULL AND ConnFree IS NOT NULL AND ConnOK IS NOT NULL AND ConnERR IS NOT NULL
  AND MaxConnUsed IS NOT NULL AND Queries IS NOT NULL AND Queries_GTID_sync IS NOT NULL
  AND Bytes_data_sent IS NOT NULL AND Bytes_data_recv IS NOT NULL AND Latency_us IS NOT NULL
