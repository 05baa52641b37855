"""Synthetic corpus builders and pure-Python reference implementations shared across tests."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from types import ModuleType

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import create_df

# Column names that the operators use internally, added to test inputs to expose name collisions.
CLASHING_NAMES = (
    "id",
    "count",
    "size",
    "score",
    "features",
    "carried",
    "first",
    "rank",
    "spans",
    "_salt",
    "kept",
)


def generate_words(seed: object, n_words: int) -> list[str]:
    """Generate random words. Different seeds produce almost disjoint vocabularies."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 11)))
        for _ in range(n_words)
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra")))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with up to three partitions and extra columns with clashing names."""
    return with_clashing_columns(
        create_df(spark, "doc_id long, text string", list(rows)).coalesce(3)
    )


def sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: Sequence[str], ngram_size: int) -> set[tuple]:
    return {
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    }


def components_of(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using union-find."""
    parents = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def capture_results(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType, func_name: str
) -> list:
    """Spy on a module's function and return a list that collects the result of each subsequent call."""
    results = []
    original_func = getattr(module, func_name)

    def spy(*args):
        results.append(original_func(*args))
        return results[-1]

    monkeypatch.setattr(module, func_name, spy)
    return results


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
