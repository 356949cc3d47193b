WITH datasets(dataset) AS (
  VALUES ('role_view_director'), ('role_view_hr'), ('role_view_employee'), ('mart_employee_flat'),
         ('mart_salary_by_state'), ('mart_hires_by_quarter'), ('mart_band_by_gender')
),
roles AS (SELECT DISTINCT role FROM hr_access)
SELECT r.role, d.dataset, min(a.granted_at) IS NOT NULL AS allowed, min(a.granted_at) AS first_granted_at
FROM roles r, datasets d
LEFT JOIN hr_access a ON a.role = r.role AND a.dataset = d.dataset
GROUP BY 1, 2
