SELECT city_code, row_number() OVER (ORDER BY city_code) AS city_key, coalesce(city, city_code) AS city, state,
       coalesce(office_address, 'chua_cap_nhat') AS office_address
FROM offices FULL JOIN (SELECT DISTINCT city_code FROM customers) USING (city_code)
