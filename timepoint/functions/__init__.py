"""Column expressions that use only built-in Spark functions.

Most helpers take column names or SQL expressions as strings and return a ``Column``.
"""
