age_bands(age_band, lo, hi) AS (
  VALUES ('Até 25 anos', 0, 25), ('26 a 35 anos', 26, 35), ('36 a 45 anos', 36, 45),
         ('46 a 55 anos', 46, 55), ('56 a 65 anos', 56, 65), ('Acima de 65', 66, 200)
),
salary_bands(salary_band, lo, hi) AS (
  VALUES ('Até 40k', 0, 40000), ('40k a 70k', 40001, 70000), ('70k a 100k', 70001, 100000),
         ('100k a 150k', 100001, 150000), ('Acima de 150k', 150001, 9999999)
),
genders(gender_code, gender) AS (
  VALUES ('M', 'Masculino'), ('F', 'Feminino'), ('U', 'Não informado')
),
clean AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(emp_id), '[+-]?[0-9]+')
         THEN try_cast(trim(emp_id) AS INTEGER) END AS c_emp_id,
    nullif(upper(trim(state)), '') AS c_state,
    nullif(trim(city), '') AS c_city,
    trim(region) AS c_region,
    coalesce(nullif(upper(trim(gender)), ''), 'U') AS c_gender,
    CASE WHEN regexp_full_match(trim(age_in_yrs), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast(trim(age_in_yrs) AS DECIMAL(38,18)) END AS c_age,
    CASE WHEN regexp_full_match(trim(salary), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast(trim(salary) AS DECIMAL(38,18)) END AS c_salary,
    CASE WHEN regexp_full_match(trim(nullif(weight_in_kgs, '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast(trim(weight_in_kgs) AS DECIMAL(38,18)) END AS c_weight,
    CASE WHEN regexp_full_match(trim(nullif(age_in_company, '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast(trim(age_in_company) AS DECIMAL(38,18)) END AS c_tenure,
    CASE WHEN regexp_full_match(replace(trim(last_hike_percent), '%', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast(replace(trim(last_hike_percent), '%', '') AS DECIMAL(38,18)) END AS c_hike,
    CASE WHEN regexp_full_match(trim(date_of_joining), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(trim(date_of_joining), '%m/%d/%Y') AS DATE) END AS c_hire,
    CASE WHEN regexp_full_match(trim(date_of_birth), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(trim(date_of_birth), '%m/%d/%Y') AS DATE) END AS c_birth
  FROM hr_raw
),
loaded AS (
  SELECT clean.*, ab.age_band, sb.salary_band, g.gender AS gender_label,
    CAST(c_salary AS DECIMAL(12,2)) AS amount,
    CAST(c_age AS DECIMAL(5,2)) AS age_years,
    CAST(c_tenure AS DECIMAL(5,2)) AS tenure_years,
    CAST(c_hike AS DECIMAL(5,2)) AS hike_pct
  FROM clean
  JOIN age_bands ab ON c_age BETWEEN ab.lo AND ab.hi
  JOIN salary_bands sb ON c_salary BETWEEN sb.lo AND sb.hi
  JOIN genders g ON g.gender_code = c_gender
  WHERE c_emp_id IS NOT NULL AND salary IS NOT NULL AND c_hire IS NOT NULL
    AND c_birth IS NOT NULL AND c_state IS NOT NULL AND c_city IS NOT NULL
)
