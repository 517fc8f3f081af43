"""Derive analysis variables, strata and model inputs from the cohort's raw features."""
