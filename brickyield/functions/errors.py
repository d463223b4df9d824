"""Row-level prediction errors. Relative errors are fractions, not percentages.

Unsold listings are right-censored: their time on market is only a lower bound on their time to
sell. The error of a time prediction therefore depends on whether the listing was sold.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, try_divide, when


def signed_error(actual: Column, predicted: Column) -> Column:
    """Return the relative error (positive for underprediction), or null if ``actual`` is zero."""
    return try_divide(actual - predicted, F.abs(actual))


def percentage_error(actual: Column, predicted: Column) -> Column:
    """Return the absolute relative error."""
    return F.abs(signed_error(actual, predicted))


def floored_percentage_error(actual: Column, predicted: Column) -> Column:
    """Like ``percentage_error``, but a zero ``actual`` gives a very large error instead of null."""
    return F.abs(actual - predicted) / greatest(
        F.abs(actual), lit(sys.float_info.epsilon)
    )


def censored_percentage_error(
    actual: Column, predicted: Column, sold: Column
) -> Column:
    """Penalize only overprediction for sold listings and only underprediction for unsold ones.

    Any other status returns the signed error.
    """
    error = signed_error(actual, predicted)
    return (
        when(error.isNull(), None)
        .when(sold == 1, greatest(-error, lit(0.0)))
        .when(sold == 0, greatest(error, lit(0.0)))
        .otherwise(error)
    )


def censored_residuals(
    actual: Column, predicted: Column, sold: Column
) -> dict[str, Column]:
    """Return the ``error`` and ``error_rate`` columns.

    Both are 0 for an unsold listing unless its time on market exceeds the prediction.
    """
    is_penalized = (sold == 1) | (actual > predicted)
    error = actual - predicted
    return {
        "error": when(is_penalized, error).otherwise(0.0),
        "error_rate": when(is_penalized, try_divide(error, actual)).otherwise(0.0),
    }
