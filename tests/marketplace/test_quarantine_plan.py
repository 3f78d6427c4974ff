"""Tests for quarantine shuffles when the referenced tables are too large to broadcast."""

import re

from tallyhouse.plans import marketplace_quarantine
from tallyhouse.sources.workspace import stage
from tests.support import assert_rows_equal, get_executed_plan, session_settings


def test_full_rows_are_shuffled_once_regardless_of_foreign_key_count(spark):
    keys = ["order_id", "product_id", "seller_id"]
    columns = [
        f"md5(string(id + {offset})) AS {key}" for offset, key in enumerate(keys)
    ]
    lines_df = stage(spark.range(20_001).selectExpr(*columns, "id AS price"))
    parent_df = stage(spark.range(20_000).selectExpr("md5(string(id)) AS id"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        classified_df = marketplace_quarantine._classify_rows(
            lines_df, {key: parent_df.toDF(key) for key in keys}
        )
        assert (
            len(
                re.findall(
                    "Exchange hashpartitioning", get_executed_plan(classified_df)
                )
            )
            == 1
        )
    expected = [("kept", 19_998), ("no_order", 1), ("no_product", 1), ("no_seller", 1)]
    assert_rows_equal(classified_df.groupBy("outcome").count(), expected)
