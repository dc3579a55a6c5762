-- Each rental line with the dearest cheaper plan of its type.
SELECT
    bill_id,
    line.plan_id,
    billed_amount,
    cheaper.plan_id AS cheaper_plan_id,
    cheaper.monthly_rental AS cheaper_rental,
    cheaper.monthly_rental - billed_amount AS amount_impact
FROM $rental_lines AS line
LEFT JOIN $current_plans AS own USING (plan_id)
LEFT JOIN $current_plans AS cheaper
    ON cheaper.plan_type = own.plan_type AND cheaper.monthly_rental < billed_amount
QUALIFY row_number() OVER (
    PARTITION BY bill_id ORDER BY cheaper.monthly_rental DESC, cheaper.plan_key DESC
) = 1
