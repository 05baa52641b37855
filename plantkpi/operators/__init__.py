"""DataFrame transformations: cleaning, aggregations, KPIs, diagnostics, repairs and audits.

Operators do not read or write tables. Code lists and thresholds are parameters that default to the plant's values.
Columns ending in ``_us`` hold exact microseconds, and those ending in ``_cs`` hold centiseconds.
"""
