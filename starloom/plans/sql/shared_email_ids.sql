WITH {{staged}}
SELECT lower(trim(email)) AS email, count(DISTINCT c_emp_id) AS ids, min(c_emp_id) AS min_emp_id, max(c_emp_id) AS max_emp_id
FROM clean WHERE emp_id IS NOT NULL AND trim(email) <> '' GROUP BY 1 HAVING count(DISTINCT c_emp_id) >= 2
