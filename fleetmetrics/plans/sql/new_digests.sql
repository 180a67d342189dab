-- Digest entries whose first gated row comes after their instance's first gated digest snapshot.
WITH d AS (
    SELECT DISTINCT d.*
    FROM query_digests d
    WHERE EXISTS (
        SELECT 1 FROM scrape_log s
        WHERE s.instance = d.instance AND s.scrape_id = d.scrape_id AND s.connect_ok AND s.pool_ok AND s.digest_ok
    )
),
firsts AS (
    SELECT instance, hostgroup, schemaname, username, digest,
        MIN(scrape_id) AS first_scrape_id, arg_min_null(digest_text, scrape_id) AS digest_text
    FROM d GROUP BY instance, hostgroup, schemaname, username, digest
),
starts AS (SELECT instance, MIN(scrape_id) AS start_id FROM d GROUP BY instance)
SELECT f.instance, f.hostgroup, f.schemaname, f.username, f.digest, f.digest_text, f.first_scrape_id
FROM firsts f JOIN starts s USING (instance)
WHERE f.first_scrape_id > s.start_id
