"""Spark jobs for the sepsis study.

Functions named `with_...` add columns to a DataFrame of stays. Functions that take `(spark, source_dir)` are
end-to-end jobs: they read the source tables in that directory and return the result. Jobs that write output
also take a destination, which defaults to a new directory in the session's shared scratch space.
"""
