"""Readers for source tables and writers for results, all with explicit schemas."""
