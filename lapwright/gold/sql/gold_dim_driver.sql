SELECT rank() OVER (ORDER BY driver_id) AS driver_key, driver_id,
    max(driver_number) AS driver_number,
    max(driver_permanent_number) AS driver_permanent_number,
    max(driver_code) AS driver_code,
    max(driver_given_name || ' ' || driver_family_name) AS full_name,
    max(driver_given_name) AS driver_given_name,
    max(driver_family_name) AS driver_family_name,
    max(driver_nationality) AS driver_nationality,
    max(driver_date_of_birth) AS driver_date_of_birth
FROM race_results
GROUP BY driver_id
