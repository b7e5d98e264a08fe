SELECT min(transaction_date)
    + unnest(generate_series(0, max(transaction_date) - min(transaction_date)))::INTEGER AS date_day
FROM dated_payments
