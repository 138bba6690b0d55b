"""Spark jobs, grouped by domain.

A report takes `(spark, data_dir)` and returns a DataFrame. A job that writes also takes an `output_dir`, publishes its
tables there and returns a summary of its changes. Both are thin wrappers around DataFrame transformations in the
same module. A `.sql` file next to a job holds the equivalent plain SQL query, which the tests use as a reference.
"""
