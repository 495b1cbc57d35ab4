"""Tables stored between steps leave nothing else on disk."""

from __future__ import annotations

import time

from panelkit.llm.components import stored


def shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}


def test_shuffled_rows_go_once_the_table_is_stored(spark):
    before = shuffle_files(spark)
    table = stored(spark.range(10_000).repartition(4, "id"))
    for _ in range(50):
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert table.count() == 10_000
