"""Common queries on the three datasets, grouped by operator type.

Each recipe takes a SparkSession and a data directory, and is short enough to copy as a template
for a new report. Where the result can be expressed in SQL, an adjacent constant holds the DuckDB
reference query, and the tests compare the two.
"""
