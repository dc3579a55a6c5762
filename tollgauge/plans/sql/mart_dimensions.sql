-- The customer mart is the staged customer table.
FROM $staged_customers
