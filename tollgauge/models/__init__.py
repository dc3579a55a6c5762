"""Models of churn, billing faults and usage, trained and applied with MLlib."""
