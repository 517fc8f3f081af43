"""Descriptive tables and the data behind the study's figures."""
