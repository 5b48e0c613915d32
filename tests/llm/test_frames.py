"""Test the shared DataFrame helpers."""

import time
from pathlib import Path

from tallyforge.llm.frames import checkpoint_with_shuffle_cleanup


def test_checkpoint_removes_shuffle_files_without_affecting_later_queries(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    shuffled = spark.range(1000).repartition(3)
    checkpointed = checkpoint_with_shuffle_cleanup(shuffled)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files
    assert sorted(shuffled.collect()) == sorted(checkpointed.collect())
    assert list_shuffle_files() - initial_files
