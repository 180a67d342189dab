-- Per map version and hostgroup id, each label and how many map rows give it.
WITH ids AS (
    SELECT instance, scrape_id, writer_hostgroup AS hostgroup, comment FROM repl_hostgroups
    UNION ALL
    SELECT instance, scrape_id, reader_hostgroup AS hostgroup, comment FROM repl_hostgroups
    WHERE reader_hostgroup <> writer_hostgroup
)
SELECT instance, scrape_id, hostgroup, COALESCE(comment, CAST(hostgroup AS VARCHAR)) AS label, COUNT(*) AS weight
FROM ids
GROUP BY instance, scrape_id, hostgroup, COALESCE(comment, CAST(hostgroup AS VARCHAR))
