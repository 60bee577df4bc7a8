"""Workload-based repartitioning for steps that need far more memory than their input size suggests.

Adaptive query execution sizes partitions by shuffled bytes, so it cannot account for rows generated after a shuffle.
The sizes here affect query plans, never results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from fundloom.sources.storage import get_file_size

_FILE_SAMPLE_SIZE = 64


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], n_partitions: float
) -> DataFrame:
    """Repartition `df` by `keys` into `n_partitions` partitions, or one per core if that is more."""
    return df.repartition(
        max(math.ceil(n_partitions), df.sparkSession.sparkContext.defaultParallelism),
        *keys,
    )


def repartition_by_input_size(
    df: DataFrame, keys: Sequence[str], bytes_per_task: int
) -> DataFrame:
    """Repartition `df` by `keys` based on its estimated input file size. With no input files, Spark picks the count."""
    if not (files := sorted(df.inputFiles())):
        return df.repartition(*keys)
    sample_sizes = [
        get_file_size(df.sparkSession, uri)
        for uri in files[:: math.ceil(len(files) / _FILE_SAMPLE_SIZE)]
    ]
    return repartition_by_keys(
        df, keys, sum(sample_sizes) / len(sample_sizes) * len(files) / bytes_per_task
    )
