-- The ten digests with the most executions over each instance's latest completed digest snapshot.
WITH latest AS (
    SELECT instance, MAX(scrape_id) AS scrape_id FROM scrape_log
    WHERE connect_ok AND pool_ok AND digest_ok GROUP BY instance
),
d AS (SELECT DISTINCT d.* FROM query_digests d JOIN latest USING (instance, scrape_id)),
g AS (
    SELECT digest, SUM(count_star) AS count_star, COUNT(DISTINCT instance) AS instances,
        MAX(digest_text) AS digest_text
    FROM d GROUP BY digest
),
r AS (
    SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY count_star DESC NULLS LAST, digest) AS BIGINT) AS rank FROM g
)
SELECT rank, digest, digest_text, count_star, instances FROM r WHERE rank <= 10
