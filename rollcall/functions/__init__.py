"""Spark SQL expression builders.

The builders take and return SQL strings, so the same expression works in ``selectExpr``,
``where``, ``F.expr`` and stored view definitions. A rule over forty columns also needs only one
JVM call instead of thousands.
"""
