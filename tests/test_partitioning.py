"""Results do not depend on how the data is partitioned."""

from __future__ import annotations

from meterlytics.plans import demand_model as D
from meterlytics.plans import quality as Q
from meterlytics.plans import readings as R


def test_same_results_for_any_shuffle_partitioning(spark, sf001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    aqe = spark.conf.get("spark.sql.adaptive.enabled")
    results = []
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            featured = sorted(map(tuple, R.featured(spark, sf001).collect()), key=repr)
            split = tuple(D.train_test_split(spark, sf001).first())
            sample = sorted(map(tuple, Q.value_sample(spark, sf001).collect()), key=repr)
            results.append((featured, split, sample))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.adaptive.enabled", aqe)
    assert results[0] == results[1]
