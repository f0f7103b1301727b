-- Phones held by two or more customers.
SELECT phone, count(*) AS n, min(id) AS kept_id,
       list_sort(list(id))[2:] AS dropped_ids
FROM customers WHERE phone IS NOT NULL GROUP BY phone HAVING count(*) >= 2
