-- Failed share of connection attempts of each distinct pool row of the instance's latest completed pool cycle.
WITH latest AS (
    SELECT instance, MAX(scrape_id) AS scrape_id FROM scrape_log
    WHERE connect_ok AND pool_ok GROUP BY instance
),
p AS (
    SELECT DISTINCT p.* FROM conn_pool p JOIN latest USING (instance, scrape_id)
)
SELECT instance, scrape_id, hostgroup, srv_host, srv_port, status, ConnOK, ConnERR,
    CASE WHEN ConnOK + ConnERR = 0 THEN NULL ELSE CAST(ConnERR AS DOUBLE) / (ConnOK + ConnERR) END AS error_ratio
FROM p
