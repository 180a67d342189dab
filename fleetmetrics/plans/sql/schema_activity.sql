-- Executions, distinct digests and users per schema in each instance's latest completed digest snapshot.
WITH latest AS (
    SELECT instance, MAX(scrape_id) AS scrape_id FROM scrape_log
    WHERE connect_ok AND pool_ok AND digest_ok GROUP BY instance
),
d AS (SELECT DISTINCT d.* FROM query_digests d JOIN latest USING (instance, scrape_id))
SELECT instance, scrape_id, schemaname, SUM(count_star) AS executions,
    COUNT(DISTINCT digest) AS digests, COUNT(DISTINCT username) AS users
FROM d
GROUP BY instance, scrape_id, schemaname
