"""Row-level rules as Spark SQL expressions, for ``selectExpr``, ``where`` and ``spark.sql``.

All expressions use only built-in functions and run in the JVM.
"""
