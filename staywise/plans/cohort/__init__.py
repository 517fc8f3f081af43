"""Cohort selection and attrition reporting."""
