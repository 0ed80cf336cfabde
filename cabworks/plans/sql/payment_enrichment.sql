SELECT t.*, p.is_valid_payment, p.payment_description
FROM trip_records t LEFT JOIN payment_codes p ON t.payment_type = p.payment_type
