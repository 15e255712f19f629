"""Shared scratch space and Spark configuration scoped to a single step."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest

from tillhouse.errors import ConfigurationError
from tillhouse.runtime import (
    run_concurrently,
    default_settings,
    materialize,
    new_scratch_path,
    scratch_scope,
)

OPEN_COST_KEY = "spark.sql.files.openCostInBytes"


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(1), "outside")
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, [lambda: materialize(spark.range(1), "inside")]
        )
        scoped_file = Path(scoped_df.inputFiles()[0].removeprefix("file://"))
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert outer_df.count() == 1


def test_scratch_path_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "x")


def test_default_setting_persists_until_last_overlapping_scope_exits(spark):
    first_scope, second_scope = (
        default_settings(spark, {OPEN_COST_KEY: 1}) for _ in range(2)
    )
    with ExitStack() as stack:
        with first_scope:
            stack.enter_context(second_scope)
        assert spark.conf.get(OPEN_COST_KEY) == "1"
    assert spark.conf.get(OPEN_COST_KEY, None) is None


def test_session_setting_overrides_default(spark, configure):
    configure(OPEN_COST_KEY, "7")
    with default_settings(spark, {OPEN_COST_KEY: 1}):
        assert spark.conf.get(OPEN_COST_KEY) == "7"
    assert spark.conf.get(OPEN_COST_KEY) == "7"
