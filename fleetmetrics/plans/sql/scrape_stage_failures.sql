-- Every distinct failed cycle with the stage that failed, its error and how late its row was written.
SELECT DISTINCT instance, scrape_id,
    CASE WHEN connect_ok = FALSE THEN 'connect' WHEN pool_ok IS NOT TRUE THEN 'pool' ELSE 'digest' END AS failed_stage,
    error,
    epoch_ms(logged_at) - scrape_id AS delay_ms
FROM scrape_log
WHERE NOT COALESCE(connect_ok AND pool_ok AND digest_ok, FALSE)
