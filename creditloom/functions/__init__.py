"""Scalar functions that take and return Spark SQL expression strings, so evaluation stays in the JVM."""
