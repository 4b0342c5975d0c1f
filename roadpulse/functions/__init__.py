"""Shared Spark SQL expressions for use with `where`, `selectExpr` and `expr`."""
