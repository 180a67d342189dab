-- Growth of each backend entry's running totals between consecutive gated pool rows; a smaller value is a restart.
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
        LAG(scrape_id) OVER w AS prev_scrape_id,
        LAG(ConnOK) OVER w AS p_ok, LAG(ConnERR) OVER w AS p_err, LAG(Queries) OVER w AS p_q,
        LAG(Bytes_data_sent) OVER w AS p_sent, LAG(Bytes_data_recv) OVER w AS p_recv
    FROM p
    WINDOW w AS (PARTITION BY instance, hostgroup, srv_host, srv_port ORDER BY scrape_id)
)
SELECT instance, hostgroup, srv_host, srv_port, prev_scrape_id, scrape_id,
    scrape_id - prev_scrape_id AS interval_ms,
    CASE WHEN ConnOK < p_ok THEN ConnOK ELSE ConnOK - p_ok END AS conn_ok,
    CASE WHEN ConnERR < p_err THEN ConnERR ELSE ConnERR - p_err END AS conn_err,
    CASE WHEN Queries < p_q THEN Queries ELSE Queries - p_q END AS queries,
    CASE WHEN Bytes_data_sent < p_sent THEN Bytes_data_sent ELSE Bytes_data_sent - p_sent END AS bytes_sent,
    CASE WHEN Bytes_data_recv < p_recv THEN Bytes_data_recv ELSE Bytes_data_recv - p_recv END AS bytes_recv
FROM o
WHERE prev_scrape_id IS NOT NULL
