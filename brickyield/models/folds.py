"""Assign rows to evenly sized folds, for several fold specifications at once and without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, when, xxhash64

from brickyield.operators.ordering import SortOrder, find_keys_at_positions_batch

CONTIGUOUS_FOLDS = 5
SHUFFLED_FOLDS = 4


@dataclass(frozen=True)
class Folds:
    """A split into ``count`` contiguous folds ordered by ``key``; extra rows go to the first folds.

    The key is a struct that uniquely identifies each row and whose first field is numeric. Rows
    with a null key are not assigned to a fold.
    """

    name: str
    key: Column
    count: int

    @classmethod
    def shuffled(
        cls,
        key_cols: Sequence[str],
        count: int = SHUFFLED_FOLDS,
        seed: int = 0,
        name: str = "fold",
    ) -> Folds:
        """Create pseudo-random folds that depend only on the key columns and the seed."""
        return cls(name, struct(xxhash64(lit(seed), *key_cols), *key_cols), count)

    def starts(self, n_rows: int) -> list[int]:
        """Return the start position of every fold except the first."""
        fold_size, remainder = divmod(n_rows, self.count)
        return [
            fold * fold_size + min(fold, remainder) for fold in range(1, self.count)
        ]


def with_folds(df: DataFrame, *specs: Folds) -> DataFrame:
    """Add a fold column for each spec. Finding the boundary keys takes two passes in total."""
    boundaries_by_spec = find_keys_at_positions_batch(
        df, [(spec.key, spec.starts) for spec in specs]
    )
    columns = {}
    for spec, boundaries in zip(specs, boundaries_by_spec, strict=True):
        key_type = df.select(spec.key).schema[0].dataType
        boundary_flags = (
            spec.key >= struct(*map(lit, boundary)).cast(key_type)
            for boundary in boundaries
        )
        first_fold = when(spec.key.isNotNull(), 0)
        columns[spec.name] = sum(
            (flag.cast("int") for flag in boundary_flags), first_fold
        )
    return df.withColumns(columns)


def with_contiguous_folds(
    df: DataFrame,
    order_by: SortOrder,
    n_folds: int = CONTIGUOUS_FOLDS,
    name: str = "fold",
) -> DataFrame:
    """Assign all rows to contiguous folds in ascending ``order_by`` order."""
    return with_folds(df, Folds(name, struct(*order_by), n_folds))
