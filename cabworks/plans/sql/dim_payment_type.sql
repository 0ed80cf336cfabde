SELECT payment_type, payment_description, is_valid_payment FROM payment_codes
UNION ALL SELECT -1, 'Unknown', false
