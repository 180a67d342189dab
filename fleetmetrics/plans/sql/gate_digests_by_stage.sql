-- Distinct digest rows of cycles whose connect, pool and digest stages all succeeded.
SELECT DISTINCT d.*
FROM query_digests d
WHERE EXISTS (
    SELECT 1 FROM scrape_log s
    WHERE s.instance = d.instance AND s.scrape_id = d.scrape_id AND s.connect_ok AND s.pool_ok AND s.digest_ok
)
