"""Scalar functions that take and return Spark SQL expression strings.

Checks are written, stored and reported as SQL strings, so these functions compose with them
directly. Spark also parses a whole expression in one JVM call, whereas each ``Column`` operator
needs several. For a suite of checks, that overhead would exceed the scan time.
"""
