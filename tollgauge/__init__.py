"""Revenue assurance and churn analytics for subscription billing, on Apache Spark."""

__version__ = "0.1.0"
