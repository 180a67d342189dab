-- Top ten groups per completed cycle with include ['select%', 'update%'] and exclude ['%for update']
-- for every instance. Matching folds ASCII letters only; backslash is an ordinary character.
WITH d AS (
    SELECT DISTINCT d.*
    FROM query_digests d
    WHERE EXISTS (
        SELECT 1 FROM scrape_log s
        WHERE s.instance = d.instance AND s.scrape_id = d.scrape_id AND s.connect_ok AND s.pool_ok AND s.digest_ok
    )
),
f AS (
    SELECT *, translate(digest_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM d
),
kept AS (
    SELECT * EXCLUDE (folded) FROM f
    WHERE (folded LIKE 'select%' OR folded LIKE 'update%') AND NOT (folded LIKE '%for update')
),
v AS (
    SELECT k.*,
        (SELECT MAX(r.scrape_id) FROM repl_hostgroups r
         WHERE r.instance = k.instance AND r.scrape_id <= k.scrape_id) AS version
    FROM kept k
),
l AS (
    SELECT v.*, COALESCE(r.comment, CAST(v.hostgroup AS VARCHAR)) AS label
    FROM v
    LEFT JOIN repl_hostgroups r
        ON r.instance = v.instance AND r.scrape_id = v.version
       AND (r.writer_hostgroup = v.hostgroup OR r.reader_hostgroup = v.hostgroup)
),
g AS (
    SELECT instance, scrape_id, label AS hostgroup, schemaname, digest, digest_text,
        SUM(count_star) AS count_star, MIN(min_time) AS min_time, MAX(max_time) AS max_time
    FROM l
    GROUP BY instance, scrape_id, label, schemaname, digest, digest_text
),
ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (
        PARTITION BY instance, scrape_id
        ORDER BY count_star DESC NULLS LAST, hostgroup ASC NULLS LAST, schemaname ASC NULLS LAST,
                 digest ASC NULLS LAST, digest_text ASC NULLS LAST
    ) AS BIGINT) AS rank
    FROM g
)
SELECT instance, scrape_id, rank, hostgroup, schemaname, digest, digest_text, count_star, min_time, max_time
FROM ranked
WHERE rank <= 10
  AND digest_text IS NOT NULL AND count_star IS NOT NULL AND min_time IS NOT NULL AND max_time IS NOT NULL
