-- Non-NULL comments borne by two or more map rows of one version, with their writers.
SELECT instance, scrape_id, comment AS label, COUNT(*) AS pairs,
    list_sort(list_distinct(list(writer_hostgroup))) AS writers
FROM repl_hostgroups
WHERE comment IS NOT NULL
GROUP BY instance, scrape_id, comment
HAVING COUNT(*) >= 2
