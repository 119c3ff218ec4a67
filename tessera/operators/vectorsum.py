"""Many sums in one aggregate: a vector of per-row terms summed by Spark ML's Summarizer.

Hundreds of separate SQL sum or covariance aggregates make very large generated code
that is slow to compile; one vector-valued aggregate has a single buffer per group,
merges partial sums like any other aggregate, and needs no code generation per term.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vector_sums(df: DataFrame, groups: Sequence[str], terms: Sequence[Column]) -> DataFrame:
    """Per group: n (rows) and ``sums``, the array of the sums of ``terms`` in order."""
    vec = array_to_vector(F.array(*[t.cast("double") for t in terms])).alias("_v")
    return (df.select(*groups, vec)
            .groupBy(*groups)
            .agg(F.count(F.lit(1)).alias("n"), Summarizer.sum(F.col("_v")).alias("_s"))
            .select(*groups, "n", vector_to_array("_s").alias("sums")))
