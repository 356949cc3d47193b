SELECT emp_id, last_name, salary, count(*) AS occurrences
FROM hr_raw
GROUP BY emp_id, name_prefix, first_name, middle_initial, last_name, gender, email, fathers_name, mothers_name, mothers_maiden_name, date_of_birth, time_of_birth, age_in_yrs, weight_in_kgs, date_of_joining, quarter_of_joining, half_of_joining, year_of_joining, month_of_joining, month_name_of_joining, short_month, day_of_joining, dow_of_joining, short_dow, age_in_company, salary, last_hike_percent, ssn, phone, place_name, county, city, state, zip, region, user_name, password
HAVING count(*) > 1
