"""Data cleaning rules as Spark SQL expressions.

Every function takes SQL expressions, usually column names, and returns a SQL expression. They can
be nested and used wherever Spark accepts SQL: ``selectExpr``, ``where``, ``F.expr``. All of them
run in the JVM, never raise on invalid data, and are independent of the session time zone and ANSI
mode.

They use strings rather than ``Column`` objects because a sync combines thousands of operations,
and each ``Column`` operation is a separate call into the JVM.
"""
