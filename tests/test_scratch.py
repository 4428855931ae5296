from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfcast.scratch import (
    checkpoint,
    materialize,
    materialize_all,
    scratch_scope,
    get_scratch_root,
)
from shelfcast.sources import folders


def test_materialize_writes_under_scratch_root(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(5))
    with scratch_scope(spark):
        scoped_files = [
            df.inputFiles()[0] for df in materialize_all(outer_df, outer_df)
        ]
        assert all(folders.exists(spark, path) for path in scoped_files)
    assert not any(folders.exists(spark, path) for path in scoped_files)
    assert outer_df.count() == 5


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_scratch_root(
            SimpleNamespace(
                sparkContext=yarn_context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=yarn_context, conf={}))


def test_checkpoint_is_deleted_on_scope_exit(spark):
    root = Path(get_scratch_root(spark).removeprefix("file:"))
    existing_dirs = set(root.rglob("rdd-*"))
    with scratch_scope(spark):
        checkpointed_df = checkpoint(spark.range(5))
        (checkpoint_dir,) = set(root.rglob("rdd-*")) - existing_dirs
        assert checkpointed_df.count() == 5
    assert not checkpoint_dir.exists()
