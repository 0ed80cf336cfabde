SELECT t.*, p.is_valid_payment,
       CASE WHEN p.is_valid_payment THEN t.total_amount ELSE 0.0 END AS valid_revenue
FROM trip_records t LEFT JOIN payment_codes p ON t.payment_type = p.payment_type
