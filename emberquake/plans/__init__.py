"""Predefined queries over a directory of recorded tables.

Each query takes a SparkSession and that directory, and returns a DataFrame. Queries that write
tables accept an ``output`` directory, defaulting to a working directory that lasts until the
application ends. Queries that can be expressed in SQL have a ``.sql`` file of the same name
alongside them, and the tests verify that both return the same result.
"""
