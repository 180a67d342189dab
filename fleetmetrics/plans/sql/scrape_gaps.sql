-- Consecutive distinct cycles of an instance more than 30000 ms apart.
WITH c AS (SELECT DISTINCT instance, scrape_id FROM scrape_log),
o AS (
    SELECT instance, LAG(scrape_id) OVER (PARTITION BY instance ORDER BY scrape_id) AS prev_scrape_id, scrape_id
    FROM c
)
SELECT instance, prev_scrape_id, scrape_id, scrape_id - prev_scrape_id AS gap_ms
FROM o
WHERE scrape_id - prev_scrape_id > 30000
