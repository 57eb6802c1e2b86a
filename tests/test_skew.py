"""A PDF path holding a large share of the leads is split over several tasks of
the backfill join."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stageflow.functions.dates import RunClock
from stageflow.operators.backfill import backfill
from stageflow.schemas import LEAD_COLUMNS, STAGING_SCHEMA

from .fixtures import AS_OF, documents_df

ROWS = 4000
PARTITIONS = 8


def _skewed_staging(spark):
    # Made-up leads: 40 % cite one PDF, 20 % cite none, the rest spread out.
    rows = []
    for i in range(ROWS):
        if i % 5 in (0, 1):
            path = "a.pdf"
        elif i % 5 == 2:
            path = None
        else:
            path = f"p{i % 300}.pdf"
        values = dict.fromkeys(LEAD_COLUMNS)
        values.update(uuid=f"u{i}", pdf_url=path, meeting_date=datetime(2024, 6, 1))
        rows.append(tuple(values[c] for c in LEAD_COLUMNS) + (datetime(2025, 1, 9, 0, 0, i % 60),))
    return spark.createDataFrame(rows, STAGING_SCHEMA).repartition(PARTITIONS)


@pytest.fixture()
def shuffle_join(spark):
    wanted = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(PARTITIONS),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    saved = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    yield
    for k, v in saved.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_hot_path_is_split(spark, shuffle_join):
    joined = backfill(_skewed_staging(spark), documents_df(spark), RunClock(AS_OF))
    sizes = joined.select(F.spark_partition_id().alias("p"), "meeting_date", "uuid")
    rows = sizes.collect()
    assert len(rows) == ROWS
    # 40 % of the leads share a path; split, no task holds 30 % of all.
    assert max(Counter(r["p"] for r in rows).values()) < 0.3 * ROWS
    assert "skew=true" in sizes._jdf.queryExecution().executedPlan().toString()
