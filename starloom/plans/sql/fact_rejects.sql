WITH {{staged}},
classified AS (
  SELECT clean.*,
    CASE
      WHEN c_emp_id IS NULL OR salary IS NULL OR c_hire IS NULL OR c_birth IS NULL THEN 'missing_required'
      WHEN c_state IS NULL THEN 'no_state'
      WHEN c_city IS NULL THEN 'no_city'
      WHEN c_gender NOT IN ('M', 'F', 'U') THEN 'unknown_gender'
      WHEN c_age IS NULL OR NOT EXISTS (SELECT 1 FROM age_bands b WHERE c_age BETWEEN b.lo AND b.hi) THEN 'no_age_band'
      WHEN NOT EXISTS (SELECT 1 FROM salary_bands b WHERE c_salary BETWEEN b.lo AND b.hi) THEN 'no_salary_band'
    END AS reason
  FROM clean
)
SELECT reason, emp_id, state, city, gender, age_in_yrs, salary FROM classified WHERE reason IS NOT NULL
