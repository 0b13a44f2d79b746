"""Simple linear regression per meter and hour: tomorrow's load on today's load at the same hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.functions.curves import explode_by_hour


def fit_meter_regressions(prepared_df: DataFrame) -> DataFrame:
    """Fit a least-squares ``intercept`` and ``slope`` per meter and hour in a single aggregation.

    Both are null if today's load is constant, since the regression is then underdetermined.
    """
    has_variance = F.min("today") < F.max("today")
    return (
        explode_by_hour(
            prepared_df, ["mp_id"], today="load_curve", tomorrow="tload_curve"
        )
        .groupBy("mp_id", "hour_no")
        .agg(
            F.count("*").alias("n_train"),
            F.when(has_variance, F.regr_intercept("tomorrow", "today")).alias(
                "intercept"
            ),
            F.when(has_variance, F.regr_slope("tomorrow", "today")).alias("slope"),
        )
    )


def apply_meter_regressions(
    coefficients_df: DataFrame, prepared_df: DataFrame
) -> DataFrame:
    """Add each meter's ``n_train`` and ``slopes``, and the forecast column ``line_tload_curve``.

    Hours without a fitted regression, including all hours of a new meter, fall back to today's load.
    """
    meter_models_df = coefficients_df.groupBy("mp_id", "n_train").agg(
        F.sort_array(F.collect_list(F.struct("hour_no", "intercept", "slope"))).alias(
            "lines"
        )
    )
    regression_expr = "lines[hour].intercept + lines[hour].slope * today"
    forecast_expr = (
        f"transform(load_curve, (today, hour) -> coalesce({regression_expr}, today))"
    )
    output_columns = {
        "n_train": F.zeroifnull("n_train"),
        "slopes": F.col("lines.slope"),
        "line_tload_curve": F.expr(forecast_expr),
    }
    return (
        prepared_df.join(meter_models_df, "mp_id", "left")
        .withColumns(output_columns)
        .drop("lines")
    )
