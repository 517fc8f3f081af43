"""Data quality checks on the source tables and audits of the study's processing rules."""
