SELECT c_custkey, c_nationkey,
       row_number() OVER (PARTITION BY c_nationkey ORDER BY c_acctbal DESC, c_custkey)::INTEGER
           AS place,
       c_name, c_acctbal
FROM customer
WHERE NOT isnan(c_acctbal)
QUALIFY place <= 5
