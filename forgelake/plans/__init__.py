"""Predefined pipelines over a dataset directory. Each plan takes ``(spark, data_dir)`` and returns a DataFrame.

Plans never modify the dataset. A plan that writes or mutates a table works on a copy in scratch space and reads the
result back, making it a dry run of the underlying job. Most plans have a matching ``..._SQL`` constant, a DuckDB
reference query that computes the same result independently of the library; the tests compare the two.
"""
