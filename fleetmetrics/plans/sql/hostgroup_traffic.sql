-- Per cycle and label, summed growth of backend query and byte totals, once per matching map row.
WITH p AS (
    SELECT DISTINCT p.*
    FROM conn_pool p
    WHERE EXISTS (
        SELECT 1 FROM scrape_log s
        WHERE s.instance = p.instance AND s.scrape_id = p.scrape_id AND s.connect_ok AND s.pool_ok
    )
),
o AS (
    SELECT *,
        LAG(scrape_id) OVER w AS prev_scrape_id, LAG(Queries) OVER w AS p_q,
        LAG(Bytes_data_sent) OVER w AS p_sent, LAG(Bytes_data_recv) OVER w AS p_recv
    FROM p
    WINDOW w AS (PARTITION BY instance, hostgroup, srv_host, srv_port ORDER BY scrape_id)
),
d AS (
    SELECT instance, scrape_id, hostgroup,
        CASE WHEN Queries < p_q THEN Queries ELSE Queries - p_q END AS queries,
        CASE WHEN Bytes_data_sent < p_sent THEN Bytes_data_sent ELSE Bytes_data_sent - p_sent END AS bytes_sent,
        CASE WHEN Bytes_data_recv < p_recv THEN Bytes_data_recv ELSE Bytes_data_recv - p_recv END AS bytes_recv
    FROM o WHERE prev_scrape_id IS NOT NULL
),
v AS (
    SELECT d.*,
        (SELECT MAX(r.scrape_id) FROM repl_hostgroups r
         WHERE r.instance = d.instance AND r.scrape_id <= d.scrape_id) AS version
    FROM d
),
l AS (
    SELECT v.*, COALESCE(r.comment, CAST(v.hostgroup AS VARCHAR)) AS label
    FROM v
    LEFT JOIN repl_hostgroups r
        ON r.instance = v.instance AND r.scrape_id = v.version
       AND (r.writer_hostgroup = v.hostgroup OR r.reader_hostgroup = v.hostgroup)
)
SELECT instance, scrape_id, label AS hostgroup, COUNT(*) AS entries, SUM(queries) AS queries,
    SUM(bytes_sent) AS bytes_sent, SUM(bytes_recv) AS bytes_recv
FROM l
GROUP BY instance, scrape_id, label
