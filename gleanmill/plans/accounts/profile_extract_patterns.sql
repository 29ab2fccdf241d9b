SELECT column_name,
       regexp_replace(cell, '[\pL\pM]+', 'a', 'g')
           .regexp_replace('[0-9]+', '9', 'g')
           .regexp_replace('[\s\v\pZ]+', ' ', 'g') AS pattern,
       count(*) AS n_rows, min(cell) AS example
FROM account_extracts
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (id, name, segment, balance, updated))
GROUP BY 1, 2
