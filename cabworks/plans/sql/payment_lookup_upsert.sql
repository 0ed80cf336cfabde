WITH newest AS (
  SELECT payment_type, arg_max(payment_description, changed_at) AS payment_description,
         arg_max(is_valid_payment, changed_at) AS is_valid_payment
  FROM payment_code_changes GROUP BY payment_type
)
SELECT payment_type, payment_description, is_valid_payment FROM payment_codes
WHERE payment_type NOT IN (SELECT payment_type FROM newest)
UNION ALL SELECT payment_type, payment_description, is_valid_payment FROM newest
