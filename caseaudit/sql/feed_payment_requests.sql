-- Distinct payment requests each employee registered, by payment status.
SELECT upper(rtrim(payment_registrar)) AS employee, upper(rtrim(payment_status)) AS aspect,
       count(DISTINCT payment_request_id) AS volume, 'payment_requests' AS category
FROM payments WHERE payment_registrar IS NOT NULL
GROUP BY 1, 2
