"""One-hot encoding of integer category codes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.layout import CATEGORY_COLUMNS, KNOWN_CATEGORY_CODES

KNOWN_INDICATOR_COLUMNS = [
    f"{name}_{code}" for name, codes in KNOWN_CATEGORY_CODES.items() for code in codes
]


def indicator_columns(
    codes: Mapping[str, Sequence[int]] = KNOWN_CATEGORY_CODES,
) -> list[Column]:
    """Return a 0/1 column per listed code, e.g. ``holiday_2``. Other codes encode as all zeros."""
    pairs = [(name, code) for name in codes for code in codes[name]]
    return [
        F.expr(f"int({name} <=> {code}) AS `{name}_{code}`") for name, code in pairs
    ]


def fit_vocabulary(
    df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return each distinct code with its ``attribute``, indicator ``name`` and ``position``.

    Positions are zero-based, ordered by column and then by ascending code. Codes are ranked within
    blocks of 65,536 possible values (at most 65,536 blocks per column), so no task ranks them all.
    """
    codes_df = df.unpivot([], list(columns), "attribute", "code").dropna().distinct()
    codes_df = codes_df.withColumn("block", F.shiftright("code", 16))
    window = Window.orderBy(
        F.array_position(F.lit(list(columns)), F.col("attribute")), "block"
    )
    block_offset = F.sum("count").over(window) - F.col("count")
    blocks_df = (
        codes_df.groupBy("attribute", "block")
        .count()
        .withColumn("before", block_offset)
    )
    rank_in_block = F.row_number().over(
        Window.partitionBy("attribute", "block").orderBy("code")
    )
    return codes_df.join(blocks_df, ["attribute", "block"]).select(
        "attribute",
        "code",
        F.concat_ws("_", "attribute", "code").alias("name"),
        (F.col("before") + rank_in_block - 1).cast("int").alias("position"),
    )


def encode_codes(
    df: DataFrame, vocabulary_df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Add the one-hot ``indicators`` array and the comma-separated ``active_names``.

    A null or unknown code leaves all of its column's indicators at zero.
    """
    input_columns = df.columns
    entry_columns = [f"{column}_entry" for column in columns]
    for column, entry in zip(columns, entry_columns):
        lookup_df = vocabulary_df.filter(F.col("attribute") == column)
        lookup_df = lookup_df.select(
            F.col("code").alias(column), F.struct("position", "name").alias(entry)
        )
        df = df.join(lookup_df, column, "left")

    def set_indicator(zero: Column, index: Column) -> Column:
        return F.when(
            index.isin([F.col(f"{e}.position") for e in entry_columns]), 1
        ).otherwise(zero)

    indicators = F.transform(
        F.array_repeat(F.lit(0), vocabulary_df.count()), set_indicator
    )
    names = F.concat_ws(",", *(f"{entry}.name" for entry in entry_columns))
    return df.select(
        *input_columns, indicators.alias("indicators"), names.alias("active_names")
    )
