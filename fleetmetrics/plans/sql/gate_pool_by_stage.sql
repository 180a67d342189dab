-- Distinct pool rows of cycles whose connect and pool stages succeeded.
SELECT DISTINCT p.*
FROM conn_pool p
WHERE EXISTS (
    SELECT 1 FROM scrape_log s
    WHERE s.instance = p.instance AND s.scrape_id = p.scrape_id AND s.connect_ok AND s.pool_ok
)
