"""Scalar expressions composed entirely of Spark's built-in functions.

Each helper takes and returns Spark SQL strings, so they can be nested and used in `selectExpr`,
`where`, `expr` and `spark.sql`. A thirty-column projection also needs only thirty Py4J calls,
rather than the thousand that `Column` objects would require.
"""
