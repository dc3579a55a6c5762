"""Small synthetic input tables that combine many data quality issues.

Nullable columns are frequently null. A hot customer key accounts for a third of each table, one
usage event and one bill line are heavily duplicated, dimension tables contain duplicate ids, and
values fall on the boundaries of the business rules.
"""

import random
from datetime import UTC, date, datetime, timedelta

HOT_CUSTOMER = "CUST00000001"

_KNOWN_IDS = [f"CUST{number:08d}" for number in range(2, 30)] + [
    "",
    "ÜBER-1",
    "😀",
    "￮",
]
_UNMATCHED_IDS = ["cust00000002", " CUST00000003", "X" * 300]
_PLAN_IDS = ["PRE_S", "PRE_S_B", "PRE_M", "PRE_L", "POST_S", "POST_L", "FREE", "LONER"]
_DAYS = [date(2022, 11, 1) + timedelta(days) for days in range(242)]
_MONTHS = [day for day in _DAYS if day.day == 1]
_OUT_OF_RANGE_DAYS = [
    date(1970, 1, 1),
    date(2022, 10, 31),
    date(2023, 7, 1),
    date(2023, 8, 31),
]
_DST_START_DATE = date(2023, 3, 12)
_EVENT_TYPES = [
    "VOICE",
    " voice ",
    "DATA",
    "Data  ",
    "SMS",
    "premium  sms",
    "\tDATA",
    "",
]
_CHARGE_TYPES = [
    "USAGE",
    " usage",
    "USAGE",
    "RENTAL",
    "Rental ",
    "RENTAL",
    "overage",
    "CREDIT",
]
_AMOUNTS = [0, "0.01", "-0.07", "2.50", "4.99", 5, "5.01", -5, 10, 70, 100, 150, 300]
_MAX_EPOCH_MILLIS = 253_402_300_799_999


class _RandomDataGenerator(random.Random):
    def maybe(self, choices, null_rate=0.08):
        return None if self.random() < null_rate else self.choice(choices)

    def customer_id(self, unknown=_UNMATCHED_IDS):
        return (
            HOT_CUSTOMER
            if self.random() < 1 / 3
            else self.maybe([*_KNOWN_IDS, *unknown])
        )

    def plan_id(self):
        return self.maybe(_PLAN_IDS * 3 + ["pre_s", ""], 0.04)

    def day(self, typical_days):
        if self.random() < 0.1:
            return self.maybe(_OUT_OF_RANGE_DAYS + _DAYS[::40], 0.3)
        return self.choice(typical_days)

    def instant(self):
        time_of_day = timedelta(seconds=self.choice([0, 9_000, 86_399]))
        day = self.choice([*_DAYS[::3], _DST_START_DATE])
        return datetime.fromordinal(day.toordinal()) + time_of_day

    def profile(self):
        return {
            "region": self.maybe(
                [" éLDRA vale", "Éldra Vale", "north-EAST", "o'hare  bay ", ""]
            ),
            "segment": self.maybe(["Consumer", " consumer", "CONSUMER ", "SME"]),
            "base_plan_id": self.plan_id(),
            "complaint_count": self.maybe(range(5)),
        }


def _make_plans():
    columns = (
        "plan_id plan_type tier monthly_rental per_min_rate per_gb_rate per_sms_rate "
        "incl_minutes incl_gb incl_sms"
    ).split()
    plan_rows = [
        ("PRE_M", "PREPAID", "M", 999, "9", "9", "9", 0, 0, 0),
        ("PRE_S", "PREPAID", "S", 100, "0.5", "12", "0.25", 2, "0.5", 1),
        ("PRE_S_B", " prepaid", " s", 100, "0.5", "12", "0.25", 2, None, 1),
        ("PRE_M", "Prepaid ", "M", 150, "0.3325", "4.125", "0.085", None, "1.25", 0),
        ("PRE_L", "PREPAID", "L", 300, "0.0001", "0.5", "0.01", None, None, None),
        ("POST_S", "POSTPAID", "S", 70, "0.75", "9999.9999", "0.38", 0, 0, 0),
        ("POST_L", "postpaid", None, "300.50", "0.25", "8", "0.12", 10, 3, 5),
        ("FREE", "STAFF", "", 0, 0, 0, 0, None, 1, None),
        ("LONER", None, "XL", 150, "1", "1", "1", 1, 1, 1),
    ]
    return [
        {"plan_key": 3 * key, "plan_name": f" plan {row[0]}", **dict(zip(columns, row))}
        for key, row in enumerate(plan_rows, 1)
    ]


def _make_tariffs():
    plan_ids = [
        "PRE_S",
        "PRE_M",
        "POST_S",
        "FREE",
        "post_L_Family",
        "A_M_b_c",
        "B_s",
        "C_",
        "_S",
    ]
    voice_rates = [
        "0.75",
        "0.25",
        "0.3325",
        "0",
        "0.01",
        "0.03",
        "1.2345",
        "9999.9999",
        "0.05",
    ]
    return [
        {
            "line_no": 7 * index % 10,
            "plan_id": plan_id,
            "monthly_rental": 50 * index + 100,
            "incl_minutes": index or None,
            "per_min_rate": rate,
            "per_gb_rate": 12,
        }
        for index, (plan_id, rate) in enumerate(zip(plan_ids, voice_rates))
    ]


def _make_dates():
    date_rows = [
        {
            "date_key": int(f"{day:%Y%m%d}"),
            "date": day,
            "year": day.year,
            "month": day.month,
            "quarter": (day.month + 2) // 3,
            "month_name": f" {day:%b}".upper(),
            "day_of_week": day.weekday(),
            "is_weekend": day.weekday() > 4,
            "month_start": day.replace(day=1),
        }
        for day in _DAYS
    ]
    return [*date_rows, date_rows[0] | {"date_key": 1}]


def _generate_customers(rng):
    return [
        {
            "customer_key": 2 * key + 99_999_870,
            "customer_id": rng.customer_id(unknown=[]),
            "signup_date": rng.day(_MONTHS[:4]),
            "tenure_months": rng.maybe(range(9)),
            "churn_flag": rng.maybe([True, False, False]),
            "churn_date": rng.day(_DAYS) if rng.random() < 0.4 else None,
            **rng.profile(),
        }
        for key in range(60)
    ]


def _usage(rng):
    events = [
        {
            "usage_id": usage_id,
            "customer_id": rng.customer_id(),
            "usage_date": rng.day(_DAYS),
            "event_type": rng.maybe(_EVENT_TYPES),
            "units": rng.maybe(["0", "0.25", "0.75", "-1.5", "5", "10.04", "333.333"]),
            "plan_id": rng.plan_id(),
            "expected_charge": rng.maybe(_AMOUNTS[:9], 0.15),
        }
        for usage_id in range(700)
    ]
    events[0] |= {
        "usage_date": _DAYS[50],
        "plan_id": "PRE_S",
        "customer_id": _KNOWN_IDS[0],
    }
    events[1] |= {"units": "9999999.999", "expected_charge": "9999999999.99"}
    return events + [events[0]] * 60 + rng.sample(events, 30)


def _generate_billing(rng):
    lines = [
        {
            "customer_id": rng.customer_id(),
            "bill_month": rng.day(_MONTHS),
            "charge_type": rng.maybe(_CHARGE_TYPES),
            "plan_id": rng.plan_id(),
            "billed_amount": rng.maybe(_AMOUNTS),
            "bill_line_hash": rng.maybe([f"{number:040x}" for number in range(40)]),
        }
        for _ in range(600)
    ]
    lines[0] |= {
        "customer_id": HOT_CUSTOMER,
        "charge_type": "USAGE",
        "bill_line_hash": "f" * 40,
    }
    lines[1] |= {"billed_amount": "9999999999.99"}
    lines += [lines[0]] * 60 + rng.sample(lines, 40)
    bill_ids = rng.sample(range(-(2**40), 2**40), len(lines))
    return [{"bill_id": bill_id, **line} for bill_id, line in zip(bill_ids, lines)]


def _generate_ledger(rng, billing):
    anomaly_types = [
        "OVER_BILLING_DUPLICATE",
        " unbilled_usage_leakage",
        "Rating_Error ",
        "OTHER",
    ]
    entries = [
        {
            "bill_id": rng.maybe(
                [0, billing[0]["bill_id"], billing[1]["bill_id"]], 0.5
            ),
            "customer_id": rng.customer_id(),
            "bill_month": rng.day(_MONTHS),
            "anomaly_type": rng.maybe([*anomaly_types, "PRE_CHURN_DOWNGRADE"]),
            "amount_impact": rng.maybe(_AMOUNTS),
            "detail": rng.maybe(['two\nlines, "quoted" 📶']),
        }
        for _ in range(70)
    ]
    entries[:20] = [entry | line for entry, line in zip(entries, billing[:20])]
    return [
        {"ledger_id": key, **entry}
        for key, entry in enumerate(entries + entries[10:30])
    ]


def _generate_usage_feed(rng):
    units = [0.25, 1.0005, -2.0005, 0.0004999, 9999999.9994, 9999999.9995, 1e300, 7.0]
    records = []
    for record_id in range(200):
        received_at = rng.instant()
        received_millis = int(received_at.replace(tzinfo=UTC).timestamp()) * 1000
        event_times = [
            received_millis - delay for delay in (-1, 0, 1, 86_400_000, 86_400_001)
        ]
        edge_case_times = [
            -1,
            0,
            _MAX_EPOCH_MILLIS,
            _MAX_EPOCH_MILLIS + 1,
            received_millis // 1000,
            2**63 - 1,
        ]
        records.append(
            {
                "record_id": record_id,
                "usage_id": 0 if rng.random() < 1 / 3 else rng.randrange(640, 760),
                "customer_id": rng.customer_id(),
                "usage_date": rng.maybe(event_times * 4 + edge_case_times),
                "event_type": rng.maybe(_EVENT_TYPES),
                "units": rng.maybe([*units, float("nan"), float("-inf")]),
                "plan_id": rng.plan_id(),
                "received_at": received_at,
                "switch_name": rng.maybe(["a", "A", " a"], 0.2),
            }
        )
    return records + [records[0]] * 30 + rng.sample(records, 20)


def _generate_customer_feed(rng):
    return [
        {
            "record_id": record_id,
            "customer_id": None if rng.random() < 0.2 else rng.customer_id(),
            "signup_at": rng.maybe([rng.instant()]),
            "churn_at": rng.maybe([rng.instant()], 0.7),
            "updated_at": rng.maybe([datetime(2023, 6, day) for day in (1, 2, 3)], 0.3),
            **rng.profile(),
        }
        for record_id in rng.sample(range(1000), 120)
    ]


def generate_edge_case_tables(seed):
    """Return shuffled rows for all ten input tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    customers = _generate_customers(rng)
    usage = _usage(rng)
    billing = _generate_billing(rng)
    tables = {
        "dim_plan": _make_plans(),
        "tariff_sheet": _make_tariffs(),
        "dim_date": _make_dates(),
        "dim_customer": customers,
        "fact_usage": usage,
        "fact_billing": billing,
        "anomaly_ledger": _generate_ledger(rng, billing),
        "usage_feed": _generate_usage_feed(rng),
        "customer_feed": _generate_customer_feed(rng),
        "fact_billing_clean": [line for line in billing if line["bill_id"] % 7],
    }
    return {table: rng.sample(rows, len(rows)) for table, rows in tables.items()}
