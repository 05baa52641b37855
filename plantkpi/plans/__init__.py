"""Batch jobs that write tables: ``job(spark, input_dir, output_dir) -> DataFrame``.

A job publishes its tables to the ``Warehouse`` at ``output_dir``, or to a new directory under
``spark.checkpoint.dir`` if none is given, and returns rows read back from its output. Jobs are idempotent:
rerunning one, or restarting it after an interruption, produces the same tables.
"""
