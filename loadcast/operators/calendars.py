"""Filter stored rows by meter-day without shuffling the full table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.runtime import materialise


def build_meter_calendars(df: DataFrame, day: str = "stat_date") -> DataFrame:
    """Return one row per ``meter`` with the sorted, distinct ``days`` on which it has data.

    This is many times smaller than one row per meter-day, so Spark can broadcast it for much larger
    inputs. Above the broadcast threshold the join shuffles by meter, which per-meter windows reuse.
    """
    days = F.sort_array(F.collect_set(day)).alias("days")
    return materialise(df.groupBy(F.col("mp_id").alias("meter")).agg(days), "calendars")


def filter_by_calendars(
    df: DataFrame,
    calendars_df: DataFrame,
    offsets: Iterable[int] = (0,),
    day: str = "stat_date",
) -> DataFrame:
    """Keep rows whose ``day`` plus any of ``offsets`` is in their meter's calendar."""
    dates_sql = ", ".join(f"date_add({day}, {offset})" for offset in sorted(offsets))
    join_condition = F.expr(
        f"mp_id = meter AND arrays_overlap(days, array({dates_sql}))"
    )
    return df.join(calendars_df, join_condition, "semi")
