"""Fixed parts of the HR warehouse model: seed rows, published datasets, roles."""

from __future__ import annotations

# Gender members: code and label, keyed 1..3 in this order.
GENDER_SEED = [
    ("M", "Masculino"),
    ("F", "Feminino"),
    ("U", "Não informado"),
]
UNKNOWN_GENDER = "U"

# Age bands: label, inclusive lower and upper bound in whole years, keyed 1..6.
AGE_BAND_SEED = [
    ("Até 25 anos", 0, 25),
    ("26 a 35 anos", 26, 35),
    ("36 a 45 anos", 36, 45),
    ("46 a 55 anos", 46, 55),
    ("56 a 65 anos", 56, 65),
    ("Acima de 65", 66, 200),
]

# Salary bands: label, inclusive lower and upper bound, keyed 1..5.
SALARY_BAND_SEED = [
    ("Até 40k", 0, 40000),
    ("40k a 70k", 40001, 70000),
    ("70k a 100k", 70001, 100000),
    ("100k a 150k", 100001, 150000),
    ("Acima de 150k", 150001, 9999999),
]

# The single country every state belongs to.
COUNTRY_SEED = [("USA",)]

# Reasons a staged row does not reach the fact, in the order they are tested.
REJECT_REASONS = [
    "missing_required",
    "no_state",
    "no_city",
    "unknown_gender",
    "no_age_band",
    "no_salary_band",
]

# Warehouse layers, in reporting order.
LAYERS = [
    "staging",
    "fact_hr",
    "dim_employee",
    "dim_location",
    "dim_state",
    "dim_country",
    "dim_gender",
    "dim_age_band",
    "dim_salary_band",
    "dim_date",
]

# Published datasets and their columns, in order.
DATASET_COLUMNS = {
    "role_view_director": [
        "fact_key", "emp_id", "full_name", "gender", "age_years", "email", "ssn", "salary",
        "last_hike_pct", "hire_date", "birth_date", "city", "state", "country",
    ],
    "role_view_hr": [
        "fact_key", "full_name", "gender", "age_years", "email", "salary", "last_hike_pct",
        "city", "state", "ssn_masked",
    ],
    "role_view_employee": ["fact_key", "full_name", "gender", "city", "state", "hire_date"],
    "mart_employee_flat": [
        "fact_key", "emp_id", "full_name", "name_prefix", "gender", "age_band", "salary_band",
        "city", "state", "region", "country", "hire_date", "hire_year", "hire_quarter",
        "hire_month_name", "birth_date", "birth_year", "salary", "weight_kg", "age_years",
        "tenure_years", "last_hike_pct",
    ],
    "mart_salary_by_state": [
        "state", "region", "headcount", "avg_salary", "min_salary", "max_salary",
        "total_payroll",
    ],
    "mart_hires_by_quarter": ["hire_year", "hire_quarter", "hires", "avg_salary"],
    "mart_band_by_gender": ["salary_band", "gender", "headcount", "avg_salary"],
}
PUBLISHED_DATASETS = list(DATASET_COLUMNS)
MART_DATASETS = [d for d in PUBLISHED_DATASETS if d.startswith("mart_")]

# Columns that identify a person or their pay.
SENSITIVE_COLUMNS = {
    "ssn", "ssn_masked", "salary", "email", "birth_date", "emp_id", "last_hike_pct",
}

# Staging-only secret and contact columns that no published dataset may carry.
FORBIDDEN_COLUMNS = [
    "password", "user_name", "phone", "zip", "fathers_name", "mothers_name",
    "mothers_maiden_name", "time_of_birth", "middle_initial",
]
