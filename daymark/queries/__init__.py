"""Entry points that expose each job as a function of a SparkSession and a directory of input tables.

A query runs its job against an empty temporary warehouse and returns the main result. Each module has a companion
``<module>_sql`` with independent DuckDB SQL reference implementations, which the tests compare against.
"""
