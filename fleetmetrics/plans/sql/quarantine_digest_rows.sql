-- Distinct digest rows with a NULL field, naming the first one in table order.
WITH d AS (
    SELECT DISTINCT *,
        CASE
            WHEN instance IS NULL THEN 'instance'
            WHEN scrape_id IS NULL THEN 'scrape_id'
            WHEN hostgroup IS NULL THEN 'hostgroup'
            WHEN schemaname IS NULL THEN 'schemaname'
            WHEN username IS NULL THEN 'username'
            WHEN digest IS NULL THEN 'digest'
            WHEN digest_text IS NULL THEN 'digest_text'
            WHEN count_star IS NULL THEN 'count_star'
            WHEN first_seen IS NULL THEN 'first_seen'
            WHEN last_seen IS NULL THEN 'last_seen'
            WHEN sum_time IS NULL THEN 'sum_time'
            WHEN min_time IS NULL THEN 'min_time'
            WHEN max_time IS NULL THEN 'max_time'
        END AS bad_column
    FROM query_digests
)
SELECT * FROM d WHERE bad_column IS NOT NULL
