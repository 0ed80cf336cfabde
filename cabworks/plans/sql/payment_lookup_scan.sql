SELECT payment_type, payment_description, is_valid_payment FROM payment_codes
