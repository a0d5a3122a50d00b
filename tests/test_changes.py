"""Tests for the CDC streams. All events, including edge cases and malformed ones, are synthetic."""

import re

import pytest
from tests.support.data import timestamp_at, make_change_record
from tillstream.operators import changes
from tillstream.plans.lifecycle.jobs import stream_cdc_net_sales, stream_cdc_order_merge
from tillstream.sources.workspace import Workspace
from tillstream.streaming.lifecycle import CHANGE_QUARANTINE, LATEST_CHANGES

SPECIAL_CHARS_TEXT = ' "\\\né\U0001f600\x00'


def test_python_udf_receives_only_key_and_change_columns(spark, capsys):
    changes.track_order_updates(
        Workspace(spark).table(LATEST_CHANGES).read_stream()
    ).explain()
    (udf_args,) = re.findall(r"apply_changes\((.*?)\)", capsys.readouterr().out)
    assert re.findall(r"(\w+)#", udf_args) == ["order_id", "change"]
