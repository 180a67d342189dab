-- Share of pooled connections in use, per distinct pool row of the instance's latest completed pool cycle.
WITH latest AS (
    SELECT instance, MAX(scrape_id) AS scrape_id FROM scrape_log
    WHERE connect_ok AND pool_ok GROUP BY instance
),
p AS (SELECT DISTINCT p.* FROM conn_pool p JOIN latest USING (instance, scrape_id))
SELECT instance, scrape_id, hostgroup, srv_host, srv_port, status, ConnUsed, ConnFree, MaxConnUsed,
    CASE WHEN ConnUsed + ConnFree = 0 THEN NULL ELSE CAST(ConnUsed AS DOUBLE) / (ConnUsed + ConnFree) END AS utilization
FROM p
