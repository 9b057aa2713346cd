-- Distinct opinions each physician gave, by verdict.
SELECT upper(rtrim(opinion_user_code)) AS employee, coalesce(medical_decision, 'unknown') AS aspect,
       count(DISTINCT medical_decision_id) AS volume, 'medical_opinions' AS category
FROM medical_decisions WHERE opinion_user_code IS NOT NULL
GROUP BY 1, 2
