"""Test the physical plan properties that determine how jobs scale to large inputs."""

import re
from types import SimpleNamespace

import pytest

from tillstream.operators import fraud, publish, sales, windows
from tillstream.plans.common import read_entities, read_json_orders, read_orders
from tillstream.sources.registry import read_registry
from tillstream.sources.scratch import get_checkpoint_dir
from tillstream.sources.tables import keyed_table
from tillstream.sources.workspace import Workspace
from tillstream.streaming.merging import read_prior_rows


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(plan_text, operator_name):
    return len(re.findall(rf"^\(\d+\) \w*{operator_name}", plan_text, re.MULTILINE))


def test_hourly_sales_read_three_columns_and_shuffle_partial_sums_once(
    spark, data_dir, plan
):
    plan_text = plan(windows.customer_sales(read_orders(spark, data_dir)))
    assert (
        "ReadSchema: struct<event_time:timestamp,customer_id:string,price:decimal(24,6)>"
        in plan_text
    )
    assert count_plan_operators(plan_text, "Exchange") == 1
    assert "partial_sum" in plan_text


def test_fraud_route_parses_json_once_without_python_or_shuffle(spark, data_dir, plan):
    plan_text = plan(
        publish.to_alert_records(
            fraud.build_fraud_alerts(read_json_orders(spark, data_dir))
        )
    )
    assert plan_text.count("from_json(") == 1
    assert (
        count_plan_operators(plan_text, "Exchange")
        == count_plan_operators(plan_text, "Python")
        == 0
    )


def test_avro_decoding_uses_one_arrow_stage_and_encoding_uses_none(
    spark, data_dir, plan
):
    assert (
        count_plan_operators(
            plan(fraud.screen_entities(read_entities(spark, data_dir))), "Python"
        )
        == 1
    )
    schema = read_registry(spark, data_dir).latest_order_schema()
    published_df = publish.avro_order_records(read_orders(spark, data_dir), schema)
    assert count_plan_operators(plan(published_df), "Python") == 0


def test_high_value_filter_is_pushed_down_to_scan(spark, data_dir, plan):
    plan_text = plan(fraud.filter_high_value_orders(read_orders(spark, data_dir)))
    assert "GreaterThanOrEqual(price,1000" in plan_text


def test_top_customers_are_limited_to_ten_before_shuffle(spark, data_dir, plan):
    assert "row_number(), 10, Partial" in plan(
        sales.rank_top_customers(read_orders(spark, data_dir))
    )


def test_lookup_filters_stored_rows_by_key_before_shuffle(spark, plan):
    table = Workspace(spark).table(keyed_table("counts", "id bigint", ["id"]))
    for batch_id in range(2):
        table.upsert(spark.range(100), batch_id)
    plan_text = plan(read_prior_rows(table, 2, spark.range(3)))
    assert plan_text.index("+- Exchange") < plan_text.index("LeftSemi")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
