"""Declared schemas of the input tables, as mappings from column name to Spark type."""

from collections.abc import Mapping

from tollgauge.functions.money import AMOUNT, RATE_TYPE, UNITS

Schema = Mapping[str, str]

PLAN: Schema = {
    "plan_key": "bigint",
    "plan_id": "string",
    "plan_name": "string",
    "plan_type": "string",
    "tier": "string",
    "monthly_rental": AMOUNT,
    "incl_minutes": "bigint",
    "incl_gb": UNITS,
    "incl_sms": "bigint",
    "per_min_rate": RATE_TYPE,
    "per_gb_rate": RATE_TYPE,
    "per_sms_rate": RATE_TYPE,
}

DATE: Schema = {
    "date_key": "bigint",
    "date": "date",
    "year": "bigint",
    "month": "bigint",
    "quarter": "bigint",
    "month_name": "string",
    "day_of_week": "bigint",
    "is_weekend": "boolean",
    "month_start": "date",
}

CUSTOMER: Schema = {
    "customer_key": "bigint",
    "customer_id": "string",
    "region": "string",
    "segment": "string",
    "signup_date": "date",
    "base_plan_id": "string",
    "tenure_months": "bigint",
    "churn_flag": "boolean",
    "churn_date": "date",
    "complaint_count": "bigint",
}

USAGE: Schema = {
    "usage_id": "bigint",
    "customer_id": "string",
    "usage_date": "date",
    "event_type": "string",
    "units": UNITS,
    "plan_id": "string",
    "expected_charge": AMOUNT,
}

BILLING: Schema = {
    "bill_id": "bigint",
    "customer_id": "string",
    "bill_month": "date",
    "charge_type": "string",
    "plan_id": "string",
    "billed_amount": AMOUNT,
    "bill_line_hash": "string",
}

CLEAN_BILLING: Schema = {
    name: dtype for name, dtype in BILLING.items() if name != "bill_line_hash"
}

LEDGER: Schema = {
    "ledger_id": "bigint",
    "customer_id": "string",
    "bill_month": "date",
    "charge_type": "string",
    "anomaly_type": "string",
    "amount_impact": AMOUNT,
    "detail": "string",
    "bill_id": "bigint",
}

TARIFF_SHEET: Schema = {
    "line_no": "bigint",
    "plan_id": "string",
    "monthly_rental": AMOUNT,
    "incl_minutes": "bigint",
    "incl_gb": UNITS,
    "per_min_rate": RATE_TYPE,
    "per_gb_rate": RATE_TYPE,
}

USAGE_FEED: Schema = {
    "record_id": "bigint",
    "usage_id": "bigint",
    "customer_id": "string",
    "usage_date": "bigint",
    "event_type": "string",
    "units": "double",
    "plan_id": "string",
    "received_at": "timestamp_ntz",
    "switch_name": "string",
}

CUSTOMER_FEED: Schema = {
    "record_id": "bigint",
    "customer_id": "string",
    "region": "string",
    "segment": "string",
    "signup_at": "timestamp_ntz",
    "base_plan_id": "string",
    "churn_at": "timestamp_ntz",
    "complaint_count": "bigint",
    "updated_at": "timestamp_ntz",
    "agent_note": "string",
}

RAW_TABLES: Mapping[str, Schema] = {
    "dim_plan": PLAN,
    "dim_date": DATE,
    "dim_customer": CUSTOMER,
    "fact_usage": USAGE,
    "fact_billing": BILLING,
    "anomaly_ledger": LEDGER,
}

INPUT_TABLES: Mapping[str, Schema] = {
    **RAW_TABLES,
    "fact_billing_clean": CLEAN_BILLING,
    "tariff_sheet": TARIFF_SHEET,
    "usage_feed": USAGE_FEED,
    "customer_feed": CUSTOMER_FEED,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string accepted by Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
