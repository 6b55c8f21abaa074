"""Scalar expression helpers that take and return Spark SQL strings, for use in selectExpr and where."""
