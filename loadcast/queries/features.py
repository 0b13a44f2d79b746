"""Feature engineering queries: scaling, encoding, weather PCA and preprocessed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.functions.curves import pack_blocks
from loadcast.layout import (
    LOAD_BLOCKS,
    CATEGORY_COLUMNS,
    FLAT_COLUMNS,
    METER_DAY_KEYS,
    WEATHER_COLUMNS,
    hourly_columns,
)
from loadcast.operators.encoding import encode_codes, fit_vocabulary
from loadcast.operators.features import fit_preprocessor, with_features
from loadcast.operators.scaling import fit_min_max, fit_z_score
from loadcast.plans.preparation import (
    load_preparation,
    prepare_scoring,
    prepare_training,
)
from loadcast.plans.scaling import scale_file
from loadcast.runtime import new_scratch_path, write_table
from loadcast.sources.tables import conform_to_schema, read_table, table_path


def min_max_scale_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the training weather columns to [0, 1] and save the fitted minima and maxima."""
    train_df = read_table(spark, data_dir, "meter_day_train").select(
        "mp_id", "stat_cycle", *WEATHER_COLUMNS
    )
    scaler = fit_min_max(train_df, WEATHER_COLUMNS)
    scaler.save(spark, f"{new_scratch_path(spark, 'scaling')}/min_max.json")
    return scaler.transform(train_df)


def z_score_scale_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the training weather and same-day loads, saving the means and standard deviations."""
    columns = WEATHER_COLUMNS + hourly_columns("load")
    train_df = read_table(spark, data_dir, "meter_day_train").select(
        "mp_id", "stat_cycle", *columns
    )
    scaler = fit_z_score(train_df, columns)
    scaler.save(spark, f"{new_scratch_path(spark, 'scaling')}/z_score.json")
    return scaler.transform(train_df)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a vocabulary on the training data, then one-hot encode the scoring data."""
    vocabulary_df = fit_vocabulary(read_table(spark, data_dir, "meter_day_train"))
    saved_vocabulary_df = write_table(
        vocabulary_df, f"{new_scratch_path(spark, 'encoding')}/vocabulary"
    )
    scoring_df = read_table(spark, data_dir, "meter_day_test").select(
        "mp_id", "stat_cycle", *CATEGORY_COLUMNS
    )
    return encode_codes(scoring_df, saved_vocabulary_df).drop(*CATEGORY_COLUMNS)


def scale_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the training weather, then min-max scale the ``load`` and ``dload`` blocks."""
    train_path = table_path(data_dir, "meter_day_train")
    output_dir = new_scratch_path(spark, "scaling")
    scale_file(spark, train_path, WEATHER_COLUMNS, "z-score", f"{output_dir}/weather")
    load_columns = hourly_columns("load") + hourly_columns("dload")
    scaled_df = scale_file(
        spark, f"{output_dir}/weather", load_columns, "max-min", f"{output_dir}/loads"
    )
    return pack_blocks(conform_to_schema(scaled_df, FLAT_COLUMNS), LOAD_BLOCKS)


def weather_pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, scaled weather's three principal components and their explained variance."""
    return fit_preprocessor(
        read_table(spark, data_dir, "meter_day_train")
    ).axes.to_table(spark)


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, encode, scale, impute and label the training data, then read back the saved table."""
    train_df = read_table(spark, data_dir, "meter_day_train")
    return prepare_training(train_df, new_scratch_path(spark, "preparation"))


def prepare_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the preprocessor saved from training to the scoring data. Labels may be missing."""
    output_dir = new_scratch_path(spark, "preparation")
    preprocessor = fit_preprocessor(read_table(spark, data_dir, "meter_day_train"))
    preprocessor.save(spark, f"{output_dir}/preparation.json")
    scoring_df = read_table(spark, data_dir, "meter_day_test")
    return prepare_scoring(scoring_df, load_preparation(spark, output_dir), output_dir)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the 74 features and 24 labels shared by all models for each preprocessed training row."""
    train_df = read_table(spark, data_dir, "meter_day_train")
    features_df = with_features(fit_preprocessor(train_df).transform(train_df))
    return features_df.select(
        *METER_DAY_KEYS, "features", F.col("tload_curve").alias("labels")
    )
