-- One up sample per distinct cycle of the outcome log.
SELECT DISTINCT
    instance,
    scrape_id,
    CAST(0 AS BIGINT) AS row_seq,
    'proxysql_up' AS metric,
    CAST(CASE WHEN connect_ok AND pool_ok AND digest_ok THEN 1.0 ELSE 0.0 END AS DOUBLE) AS value
FROM scrape_log
