-- Distinct digest rows with no NULL field.
SELECT DISTINCT * FROM query_digests
WHERE instance IS NOT NULL AND scrape_id IS NOT NULL AND hostgroup IS NOT NULL AND schemaname IS NOT NULL
  AND username IS NOT NULL AND digest IS NOT NULL AND digest_text IS NOT NULL AND count_star IS NOT NULL
  AND first_seen IS NOT NULL AND last_seen IS NOT NULL AND sum_time IS NOT NULL AND min_time IS NOT NULL
  AND max_time IS NOT NULL
