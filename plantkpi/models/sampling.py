"""Draw many small random samples from a large table, for training ensemble models."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def draw_samples(
    df: DataFrame,
    key: Sequence[str],
    row_count: int,
    samples: int,
    size: int,
    seed: int,
) -> DataFrame:
    """Draw ``samples`` samples of ``size`` rows each (all rows if fewer), indexed by ``sample`` and ``draw``.

    ``row_count`` is the number of rows in ``df``, and ``key`` uniquely identifies them. Randomness comes from
    hashing the key, so the result does not depend on partitioning or task retries. Each row is a candidate for
    just enough samples to oversample each by a safe margin, and each sample keeps its lowest-hash candidates.
    """
    candidates_per_sample = 2 * size + 64
    samples_per_row = candidates_per_sample * samples / row_count
    key_sql = ", ".join(key)
    if samples_per_row < 1:
        df = df.filter(
            f"pmod(xxhash64({seed}, 'take part', {key_sql}), 1L << 60) < {samples_per_row * 2**60}D"
        )

    n_copies = min(samples, math.ceil(samples_per_row))
    candidates = (
        df.withColumn("offer", F.expr(f"explode(sequence(1, {n_copies}))"))
        .withColumn(
            "sample",
            F.expr(
                f"int((pmod(xxhash64({seed}, {key_sql}), {samples}) + offer) % {samples})"
            ),
        )
        .drop("offer")
    )
    sample_window = Window.partitionBy("sample").orderBy(
        F.expr(f"xxhash64({seed}, sample, {key_sql})"), *key
    )
    return candidates.withColumn("draw", F.row_number().over(sample_window)).filter(
        f"draw <= {size}"
    )
