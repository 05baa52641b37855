"""Reports computed directly from the landing zone: ``report(spark, input_dir) -> DataFrame``.

Reports do not write tables. ``sql/`` contains equivalent SQL queries, which the tests use as reference results.
"""
