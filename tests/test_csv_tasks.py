"""Tests for partitioning a folder's CSV lines across tasks. All files are synthetic."""

from contextlib import ExitStack
from tallygrove.session import default_settings


def test_setting_persists_until_last_overlapping_context_exits(spark):
    config_key = "spark.sql.files.openCostInBytes"
    with ExitStack() as stack:
        with default_settings(spark, {config_key: 1}):
            stack.enter_context(default_settings(spark, {config_key: 1}))
        assert spark.conf.get(config_key, None) == "1"
    assert spark.conf.get(config_key, None) is None
