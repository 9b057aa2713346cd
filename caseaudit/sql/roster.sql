-- Audited employees, one row per normalised key, with their role.
WITH roster AS (
    SELECT upper(rtrim(corporate_key)) AS employee,
           CASE WHEN bool_or(coalesce(lower(trim(role)) = 'medical', false)) THEN 'medical' ELSE 'regular' END AS role
    FROM staff
    WHERE in_audit AND corporate_key IS NOT NULL
    GROUP BY 1
)
SELECT employee, role FROM roster
