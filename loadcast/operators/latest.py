"""Select the latest row for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Uses an aggregate rather than a ranking window, so hot keys are reduced before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("newest")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "newest.*")
