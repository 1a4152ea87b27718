"""Ready-to-run jobs over a folder of stored tables, one function per report.

Each function takes a SparkSession and the folder holding the ``NAME.parquet``
tables, applies the operators with the report's parameters, and returns a
DataFrame; nothing is collected unless the report's answer is a scalar the
algorithm itself needs (a radius, a center).
"""
