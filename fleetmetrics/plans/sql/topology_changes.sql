-- Writers added, removed and changed between consecutive versions of each instance's map.
WITH versions AS (SELECT DISTINCT instance, scrape_id FROM repl_hostgroups),
steps AS (
    SELECT instance, scrape_id, LAG(scrape_id) OVER (PARTITION BY instance ORDER BY scrape_id) AS prev_scrape_id
    FROM versions
),
pairs AS (
    SELECT s.instance, s.scrape_id, s.prev_scrape_id,
        COALESCE(n.writer_hostgroup, o.writer_hostgroup) AS writer,
        n.writer_hostgroup IS NOT NULL AS in_new, o.writer_hostgroup IS NOT NULL AS in_old,
        (n.reader_hostgroup IS DISTINCT FROM o.reader_hostgroup OR n.check_type IS DISTINCT FROM o.check_type
         OR n.comment IS DISTINCT FROM o.comment) AS differs
    FROM steps s
    JOIN (
        SELECT s2.instance, s2.scrape_id, w.writer_hostgroup
        FROM steps s2
        JOIN repl_hostgroups w ON w.instance = s2.instance AND (w.scrape_id = s2.scrape_id OR w.scrape_id = s2.prev_scrape_id)
        WHERE s2.prev_scrape_id IS NOT NULL
        GROUP BY s2.instance, s2.scrape_id, w.writer_hostgroup
    ) k ON k.instance = s.instance AND k.scrape_id = s.scrape_id
    LEFT JOIN repl_hostgroups n ON n.instance = s.instance AND n.scrape_id = s.scrape_id AND n.writer_hostgroup = k.writer_hostgroup
    LEFT JOIN repl_hostgroups o ON o.instance = s.instance AND o.scrape_id = s.prev_scrape_id AND o.writer_hostgroup = k.writer_hostgroup
)
SELECT s.instance, s.scrape_id, s.prev_scrape_id,
    COUNT(*) FILTER (WHERE in_new AND NOT in_old) AS added,
    COUNT(*) FILTER (WHERE in_old AND NOT in_new) AS removed,
    COUNT(*) FILTER (WHERE in_new AND in_old AND differs) AS changed
FROM steps s LEFT JOIN pairs p ON p.instance = s.instance AND p.scrape_id = s.scrape_id
WHERE s.prev_scrape_id IS NOT NULL
GROUP BY s.instance, s.scrape_id, s.prev_scrape_id
