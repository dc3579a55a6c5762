-- New sign-ups, keyed after the existing customers.
SELECT
    coalesce((SELECT max(customer_key) FROM dim_customer), 0) + place AS customer_key,
    printf('CUST%08d', coalesce((SELECT max(customer_key) FROM dim_customer), 0) + place)
        AS customer_id,
    * EXCLUDE (place, record_id, updated_at, customer_id)
FROM (
    SELECT *, row_number() OVER (ORDER BY record_id) AS place
    FROM $care_states
    WHERE customer_id IS NULL
)
