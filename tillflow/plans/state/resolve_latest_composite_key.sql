SELECT l_orderkey, l_linenumber, l_shipdate,
       l_suppkey, l_partkey, l_quantity, l_extendedprice, l_returnflag
FROM lineitem
WHERE l_linenumber IS NOT NULL AND l_shipdate IS NOT NULL
QUALIFY l_returnflag IS DISTINCT FROM 'R' AND row_number() OVER (
    PARTITION BY l_orderkey, l_linenumber
    ORDER BY l_shipdate DESC, l_suppkey NULLS LAST, l_partkey NULLS LAST, l_quantity NULLS LAST,
             l_extendedprice NULLS LAST, l_returnflag NULLS LAST) = 1
