"""Integer quantisation of embeddings, which makes sums and inner products exact and reproducible across machines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on an element's magnitude, so that the difference of any two elements fits in 64 bits.
MAX_ENTRY = 1 << 62


def quantise_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantise each element x of ``embedding`` to the integer floor(``scale`` * x).

    Rows are dropped if the vector is null or empty, or if any element is null, non-finite, or has a scaled
    magnitude of at least ``MAX_ENTRY``. Other columns are unchanged.
    """
    scaled = f"double(x) * {float(scale)}D"
    is_valid = f"size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND abs({scaled}) < {MAX_ENTRY}D)"
    return embeddings.filter(is_valid).withColumn(
        "embedding", F.expr(f"transform(embedding, x -> floor({scaled}))")
    )


def most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common ``embedding`` dimension (the largest on ties) and its row count, or (0, 0) if empty."""
    dimension_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    return tuple(
        dimension_counts.orderBy(F.desc("count"), F.desc("length")).first() or (0, 0)
    )
