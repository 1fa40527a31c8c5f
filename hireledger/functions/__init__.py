"""Scalar functions implemented as Spark SQL expression builders.

Each takes a SQL string, usually a column name, and returns a SQL string that uses only built-in functions.
An entire projection is therefore sent to the JVM in one call and runs as generated code, with no Python
on the executors.
"""
