-- Order and revenue features per customer, from one wide join.
SELECT c_custkey, n_name, count(DISTINCT o_orderkey) AS n_orders, max(o_orderdate)::DATE AS last_order,
       count(l_orderkey) AS n_lines, count(*) FILTER (l_returnflag = 'R') AS n_returned,
       coalesce(sum(l_extendedprice * (1 - l_discount)) FILTER (isfinite(l_extendedprice) AND isfinite(l_discount)), 0)
           AS net_revenue
FROM customer
LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN orders ON o_custkey = c_custkey
LEFT JOIN lineitem ON l_orderkey = o_orderkey
GROUP BY ALL
