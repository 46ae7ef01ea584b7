SELECT nullif(symbol, '') AS symbol, nullif(company_name, '') AS company_name,
    nullif(series, '') AS series, nullif(listed_on, '') AS listed_on, face_value,
    nullif(security_code, '') AS security_code
FROM equity_list
