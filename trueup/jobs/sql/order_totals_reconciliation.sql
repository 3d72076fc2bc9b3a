-- Each order's stored price against the sum of its lines, in cents.
WITH live AS (
    SELECT l_orderkey AS order_key, count(*) AS lines,
        sum(if(abs(l_extendedprice) <= 1e12, round(l_extendedprice * 100), NULL)::BIGINT) AS cents
    FROM lineitem
    GROUP BY ALL
), stored AS (
    SELECT o_orderkey AS order_key,
        if(abs(o_totalprice) <= 1e12, round(o_totalprice * 100), NULL)::BIGINT AS cents
    FROM orders
)
SELECT order_key,
    coalesce(lines, 0) AS line_count,
    live.cents::BIGINT AS live_cents,
    stored.cents AS stored_cents,
    coalesce(stored_cents, 0) - coalesce(live_cents, 0) AS delta_cents,
    CASE
        WHEN stored.order_key IS NULL THEN 'new'
        WHEN live.order_key IS NULL THEN 'emptied'
        WHEN delta_cents <> 0 THEN 'drifted'
        ELSE 'equal'
    END AS drift_status
FROM live FULL JOIN stored USING (order_key)
