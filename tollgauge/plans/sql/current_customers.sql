-- Each customer id's registration with the highest key, staged.
SELECT *
FROM $staged_customers
WHERE customer_id IS NOT NULL
QUALIFY customer_key = max(customer_key) OVER (PARTITION BY customer_id)
