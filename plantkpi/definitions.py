"""The results of reports and jobs stated a second time, in plain DuckDB SQL, as a check on the first.

Each ``sql/<name>.sql`` file beside the code is one query. It may read the landed tables, and any other
definition by its name. The SQL spells out exact rounding: ``round(n * 1000 // d, -1) / 1000`` is n/d cut
to three places in whole numbers and then rounded, half away from zero, to two.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_sql_definitions(*more_folders: str) -> dict[str, str]:
    """Every definition as a statement that needs only the landed tables, by name."""
    files = [*Path(__file__).parent.glob("*/sql/*.sql")]
    files += [file for folder in more_folders for file in Path(folder).glob("*.sql")]
    queries = {file.stem: file.read_text(encoding="utf-8").strip() for file in files}
    reads = {
        name: sorted(queries.keys() & _TABLE_REFERENCE_PATTERN.findall(query))
        for name, query in queries.items()
    }

    def needed(name: str) -> dict[str, list[str]]:
        return {name: reads[name]} | {
            key: value for other in reads[name] for key, value in needed(other).items()
        }

    def statement(name: str) -> str:
        steps = TopologicalSorter(needed(name)).static_order()
        return (
            "WITH "
            + ",\n".join(f"{step} AS (\n{queries[step]}\n)" for step in steps)
            + f"\nSELECT * FROM {name}"
        )

    return {name: statement(name) for name in queries}
