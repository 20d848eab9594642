SELECT 'payment_method' AS field, unnest(['credit_card', 'debit_card', 'paypal', 'bank_transfer']) AS word
UNION ALL SELECT 'status', unnest(['active', 'cancelled'])
UNION ALL SELECT 'category_name', unnest(['Electronics', 'Clothing', 'Home & Garden', 'Sports', 'Books'])
