-- Runs of consecutive completed cycles in which a digest entry is present and unchanged.
WITH c AS (
    SELECT instance, scrape_id, ROW_NUMBER() OVER (PARTITION BY instance ORDER BY scrape_id) AS no
    FROM (SELECT DISTINCT instance, scrape_id FROM scrape_log WHERE connect_ok AND pool_ok AND digest_ok)
),
n AS (
    SELECT *, no - ROW_NUMBER() OVER (
        PARTITION BY instance, hostgroup, schemaname, username, digest, digest_text, count_star, first_seen, last_seen,
            sum_time, min_time, max_time
        ORDER BY scrape_id
    ) AS run
    FROM (SELECT DISTINCT * FROM query_digests) JOIN c USING (instance, scrape_id)
)
SELECT instance, hostgroup, schemaname, username, digest, MIN(scrape_id) AS valid_from, MAX(scrape_id) AS valid_to,
    COUNT(*) AS cycles, digest_text, count_star, first_seen, last_seen, sum_time, min_time, max_time
FROM n
GROUP BY instance, hostgroup, schemaname, username, digest, digest_text, count_star, first_seen, last_seen, sum_time,
    min_time, max_time, run
