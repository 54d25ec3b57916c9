"""Builders for scalar Spark SQL expressions.

Each function takes column names or SQL expressions and returns a SQL expression. The expressions
are composable, work in ``selectExpr``, ``where``, ``F.expr`` and ``spark.sql`` on both batch and
streaming DataFrames, and compile to generated JVM code.
"""
