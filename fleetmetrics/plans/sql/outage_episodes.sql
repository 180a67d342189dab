-- Maximal runs of cycles with up 0 per instance, in scrape_id order, with the cycle that ended each.
WITH c AS (
    SELECT DISTINCT instance, scrape_id,
        COALESCE(connect_ok AND pool_ok AND digest_ok, FALSE) AS ok
    FROM scrape_log
),
o AS (
    SELECT *,
        SUM(CASE WHEN ok THEN 1 ELSE 0 END) OVER (PARTITION BY instance ORDER BY scrape_id) AS run,
        LEAD(scrape_id) OVER (PARTITION BY instance ORDER BY scrape_id) AS next_id
    FROM c
)
SELECT instance, MIN(scrape_id) AS first_scrape_id, MAX(scrape_id) AS last_scrape_id,
    COUNT(*) AS cycles, arg_max_null(next_id, scrape_id) AS recovered_scrape_id
FROM o
WHERE NOT ok
GROUP BY instance, run
