"""Test that joins split skewed partitions even when neither side is small enough to broadcast."""

import pytest
from pyspark.sql import functions as F

from loadcast.llm.frames import digest, skew_safe_join
from tests.llm.corpora import to_multiset
from tests.sessions import configured

# Make the planner treat a few thousand rows like a full-size corpus.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("keys", [["number"], ["digest"], ["number", "digest"]])
def test_join_to_own_aggregate_splits_skewed_partitions(spark, capsys, keys, how):
    skewed_key = F.expr("if(id % 3 = 0, 0, nullif(id % 500, 1))").alias("number")
    df = spark.range(0, 12_000, 1, 12).select(
        F.xxhash64("id").alias("payload"), skewed_key
    )
    df = df.withColumn("digest", digest(F.col("number").cast("string")))
    key_counts = df.groupBy(keys).count()
    with configured(spark, LARGE_INPUT_SETTINGS):
        joined = skew_safe_join(df, key_counts, *keys, how=how)
        assert to_multiset(joined.collect()) == to_multiset(
            df.join(key_counts, keys, how)
        )
        joined.explain()
    assert "skew=true" in capsys.readouterr().out
