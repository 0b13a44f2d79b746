"""Data quality checks for repairs from lagged copies. All take packed, deduplicated rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.functions.curves import (
    ALL_HOURS_MASK,
    explode_by_hour,
    hourly_source_tags,
    hours_mask,
)
from loadcast.layout import LAG_SOURCES, METER_DAY_KEYS, LOAD_SOURCES, curve
from loadcast.operators.history import (
    REPAIR_LOOKUPS,
    REPAIR_LOOKUPS_BY_CURVE,
    Lookup,
    is_usable,
    repaired_curves,
    with_lookups,
)


def audit_lag_consistency(df: DataFrame) -> DataFrame:
    """Summarise differences between lagged copies and original readings, per meter and source."""
    lookups = {source.name: Lookup(source.block, source.lag) for source in LAG_SOURCES}
    source_structs = [
        F.struct(F.lit(source).alias("source"), F.col(lookup.name).alias("copy_curve"))
        for source, lookup in lookups.items()
    ]
    curves_df = with_lookups(df, lookups.values()).select(
        "*", F.inline(F.array(*source_structs))
    )
    abs_diff = F.abs(F.col("reading") - F.col("copy"))
    return (
        explode_by_hour(
            curves_df, ["mp_id", "source"], reading="load_curve", copy="copy_curve"
        )
        .filter(abs_diff.isNotNull())
        .groupBy("mp_id", "source")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(abs_diff > 0).alias("n_different"),
            F.avg(abs_diff).alias("mean_abs_diff"),
            F.max(abs_diff).alias("max_abs_diff"),
        )
    )


def find_gaps(df: DataFrame) -> DataFrame:
    """Find each meter's date gaps and count the days that lagged copies can fully restore."""
    # Only the presence of each hour matters, so reduce curves to bitmasks before the shuffle.
    masks_df = df.select(
        *METER_DAY_KEYS,
        *(hours_mask(curve(s.block)).alias(s.name) for s in LOAD_SOURCES),
    )
    observations = [
        F.struct(
            F.date_sub("stat_date", source.lag).alias("reading_date"),
            F.lit(source.lag == 0).alias("delivered"),
            F.col(source.name).alias("hours"),
        )
        for source in LOAD_SOURCES
    ]
    coverage_df = (
        masks_df.repartition("mp_id")
        .select("mp_id", F.inline(F.array(*observations)))
        .groupBy("mp_id", "reading_date")
        .agg(
            F.bool_or("delivered").alias("delivered"), F.bit_or("hours").alias("hours")
        )
    )
    window = Window.partitionBy("mp_id").orderBy("reading_date")
    is_restorable = ~F.col("delivered") & (F.col("hours") == ALL_HOURS_MASK)
    previous_day = F.lag("reading_date").over(window)
    n_restorable = F.col("restorable_so_far") - F.lag("restorable_so_far").over(window)
    return (
        coverage_df.withColumn(
            "restorable_so_far", F.count_if(is_restorable).over(window)
        )
        .filter("delivered")
        .select(
            "mp_id",
            F.date_add(previous_day, 1).alias("gap_start"),
            F.date_sub("reading_date", 1).alias("gap_end"),
            (F.datediff("reading_date", previous_day) - 1).alias("n_days"),
            n_restorable.cast("int").alias("n_restorable"),
        )
        .filter(F.col("n_days") > 0)
    )


def audit_lookahead(df: DataFrame) -> DataFrame:
    """Return the dates on which each labelled row's features and labels became fully available.

    ``n_future_cells`` measures lookahead leakage: the number of feature values taken from later
    rows, which would not have been available to a live forecast.
    """
    offsets = {
        name: hourly_source_tags({lookup.name: lookup.offset for lookup in lookups})
        for name, lookups in REPAIR_LOOKUPS_BY_CURVE.items()
    }
    provenance = {
        "feature_offsets": F.concat(offsets["dload_curve"], offsets["load_curve"]),
        "label_offsets": offsets["tload_curve"],
    }
    return (
        with_lookups(df, REPAIR_LOOKUPS)
        .withColumns(provenance)
        .withColumns(repaired_curves())
        .filter(is_usable())
        .select(
            *METER_DAY_KEYS,
            F.date_add("stat_date", F.array_max("feature_offsets")).alias(
                "features_known"
            ),
            F.date_add("stat_date", F.array_max("label_offsets")).alias("labels_known"),
            F.size(F.filter("feature_offsets", lambda offset: offset > 0)).alias(
                "n_future_cells"
            ),
        )
    )
