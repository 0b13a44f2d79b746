"""Standalone cleaning job for meter-day files, for use outside of training."""

from pyspark.sql import DataFrame

from loadcast.operators.fences import FENCE_MODES, Fences
from loadcast.runtime import write_table


def clean(df: DataFrame, output_dir: str, fence_mode: str = "sequential") -> Fences:
    """Fit outlier fences on flat rows and return the fences.

    Writes ``fences.json`` and the ``cleaned`` table, which excludes outliers and all-zero rows, to
    ``output_dir``.
    """
    fences = FENCE_MODES[fence_mode](df)
    fences.save(df.sparkSession, f"{output_dir}/fences.json")
    write_table(fences.clean(df), f"{output_dir}/cleaned")
    return fences
