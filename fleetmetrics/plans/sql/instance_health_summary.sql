-- Per instance: distinct cycles, failures per stage, the last cycle's up value and last full success.
WITH c AS (
    SELECT DISTINCT instance, scrape_id, connect_ok, pool_ok, digest_ok FROM scrape_log
)
SELECT
    instance,
    COUNT(*) AS cycles,
    COUNT(*) FILTER (WHERE connect_ok AND pool_ok AND digest_ok) AS up_cycles,
    COUNT(*) FILTER (WHERE connect_ok = FALSE) AS connect_failures,
    COUNT(*) FILTER (WHERE pool_ok = FALSE) AS pool_failures,
    COUNT(*) FILTER (WHERE digest_ok = FALSE) AS digest_failures,
    MAX(scrape_id) AS last_scrape_id,
    CAST(arg_max(CASE WHEN connect_ok AND pool_ok AND digest_ok THEN 1.0 ELSE 0.0 END, scrape_id) AS DOUBLE) AS last_up,
    MAX(scrape_id) FILTER (WHERE connect_ok AND pool_ok AND digest_ok) AS last_success_scrape_id
FROM c
GROUP BY instance
