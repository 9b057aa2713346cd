-- Repeated rows in the two report tables.
SELECT 'payments' AS table_name, (SELECT count(*) FROM payments) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS distinct_rows,
       (SELECT count(*) FROM payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT payment_request_id FROM payments GROUP BY 1 HAVING count(*) > 1)) AS keys_on_several_rows
UNION ALL
SELECT 'dashboard', (SELECT count(*) FROM dashboard), (SELECT count(*) FROM (SELECT DISTINCT * FROM dashboard)),
       (SELECT count(*) FROM dashboard) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dashboard)),
       (SELECT count(*) FROM (SELECT component_id FROM dashboard GROUP BY 1 HAVING count(*) > 1))
