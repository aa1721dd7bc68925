-- Customers with the earliest birth date and their age on 2027-01-01.
SELECT first_name, last_name, birth_date,
       CAST(((year(DATE '2027-01-01') - year(birth_date)) * 12 + month(DATE '2027-01-01') - month(birth_date) - CASE WHEN day(DATE '2027-01-01') < day(birth_date) THEN 1 ELSE 0 END) // 12 AS BIGINT) AS age
FROM dim_customers WHERE birth_date = (SELECT min(birth_date) FROM dim_customers)
