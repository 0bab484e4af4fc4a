"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory contains the stored tables and a timetable release (see the README). All other
parameters have defaults. Queries that write use ``output_dir`` if given, or otherwise scratch
space that lasts for the lifetime of the application. The data directory is never modified.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL for the tests.
"""
