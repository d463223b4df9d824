"""Intermediate tables, materialized in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs, enables
column pruning downstream, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from brickyield.sources.folders import Folder, OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# One list of created folders per enclosing scope or iteration.
_scope_stack: ContextVar[tuple[list[OwnedFolder], ...]] = ContextVar(
    "scratch_ledgers", default=()
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the warehouse directory in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root and not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return root or spark.conf.get("spark.sql.warehouse.dir")


def create_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Create a shared folder that is deleted when the ``scratch_scope`` or application exits."""
    folder = Folder(spark, get_scratch_root(spark)).create(
        f"brickyield-{label}-{uuid.uuid4().hex}"
    )
    folder.remove_on_exit()
    for scope_folders in _scope_stack.get():
        scope_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so they do not accumulate in long runs."""
    with _track_folders() as scope_folders:
        try:
            yield
        finally:
            _remove_folders(scope_folders)


def scratch_iterations() -> Iterator[None]:
    """Yield indefinitely, deleting the previous iteration's tables as each iteration ends."""
    previous_folders: list[OwnedFolder] = []
    while True:
        with _track_folders() as current_folders:
            yield
        _remove_folders(previous_folders)
        previous_folders = current_folders


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the DataFrame to a scratch folder and read it back, so it is computed only once."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label).path}/rows"
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _track_folders() -> Iterator[list[OwnedFolder]]:
    scope_folders: list[OwnedFolder] = []
    token = _scope_stack.set((*_scope_stack.get(), scope_folders))
    try:
        yield scope_folders
    finally:
        _scope_stack.reset(token)


def _remove_folders(folders: list[OwnedFolder]) -> None:
    for folder in folders:
        folder.remove()
