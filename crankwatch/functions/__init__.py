"""Spark SQL expression builders that take and return SQL strings.

Use them in ``selectExpr``, ``where``, ``pyspark.sql.functions.expr`` or plain SQL. They use only built-in
functions, and their results do not depend on the session time zone or ANSI mode.
"""
