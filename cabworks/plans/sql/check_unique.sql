SELECT 'payment_type_reference' AS dataset, 'payment_type' AS column_name,
       CAST(payment_type AS VARCHAR) AS key_value, count(*) AS occurrences
FROM payment_codes GROUP BY payment_type HAVING count(*) > 1
