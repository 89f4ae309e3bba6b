"""Test helpers for inspecting an operator's materialized DataFrames, query plans and shuffle files."""

from pathlib import Path


def capture_materialized_dfs(spark, monkeypatch):
    """Return a list that records every DataFrame checkpointed or written after this call."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: captured_dfs.append(df) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: captured_dfs.append(df) or original_write(df)),
    )
    return captured_dfs


def get_query_plans(dfs, capsys):
    for df in dfs:
        df.select("*").explain()
    return capsys.readouterr().out


def get_shuffle_file_sizes(spark):
    """Return the size in bytes of each shuffle file in a local session, keyed by path."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    sizes = {}
    for path in (
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    ):
        try:
            sizes[path] = path.stat().st_size
        except FileNotFoundError:
            continue
    return sizes


def get_new_shuffle_bytes(spark, existing_files):
    """Return the total size in bytes of the shuffle files that are not in ``existing_files``."""
    return sum(
        size
        for path, size in get_shuffle_file_sizes(spark).items()
        if path not in existing_files
    )
