"""Manufacturing KPIs on PySpark: OEE, reliability, quality, losses, planning and anomalies.

``operators`` and ``models`` provide DataFrame transformations. ``reports`` applies them to a landing
directory, ``plans`` contains the batch jobs that write tables, and ``streaming`` updates tables incrementally.
"""
