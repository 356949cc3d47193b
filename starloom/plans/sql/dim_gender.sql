SELECT CAST(k AS BIGINT) AS gender_key, gender_code, gender
FROM (VALUES (1, 'M', 'Masculino'), (2, 'F', 'Feminino'), (3, 'U', 'Não informado')) t(k, gender_code, gender)
