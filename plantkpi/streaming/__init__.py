"""Streaming jobs that incrementally update warehouse tables: ``job(spark, input_dir, output_dir) -> DataFrame``.

Each job processes the files that have landed since its last run and returns its table. No job uses a
watermark, because late data must never be dropped. State that never expires would exceed executor
memory, so it is kept in warehouse tables or a disk-backed state store, and each micro-batch merges only
into the part it affects. Results are independent of batch size, arrival order and restarts.
"""
