"""Cohort building and treatment-effect estimation for intensive care records, on Apache Spark."""

__version__ = "0.1.0"
