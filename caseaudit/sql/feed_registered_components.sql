-- Components each employee registered, by component type.
SELECT upper(rtrim(registration_user_code)) AS employee, component_type AS aspect, count(*) AS volume,
       'registered_components' AS category
FROM components
WHERE CAST(registered_at AS DATE) BETWEEN DATE '2018-01-01' AND DATE '2019-12-31' AND registration_user_code IS NOT NULL
GROUP BY 1, 2
