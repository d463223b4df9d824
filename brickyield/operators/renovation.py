"""Cost and duration of renovations that raise a unit's interior quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, inline, when

from brickyield.session import create_small_df

# A contractor has one rate per grade, so a larger rate table indicates invalid input.
MAX_GRADES = 100
_STEPS_SCHEMA = "array<struct<upgrades int, cost_per_m2 double, work_days double>>"


def with_upgrades(
    units: DataFrame, rates: DataFrame, area: str = "useful_area"
) -> DataFrame:
    """Return one row per unit and number of ``upgrades``, with its ``grade``, cost and duration.

    Every unit gets a row with no upgrades. Each further upgrade requires a positive area and a rate
    for the grade it starts from.
    """
    rate_rows = rates.select("from_quality", "cost_per_m2", "work_days").take(
        MAX_GRADES + 1
    )
    if len(rate_rows) > MAX_GRADES:
        raise ValueError(
            f"There can be renovation rates for at most {MAX_GRADES} grades"
        )
    rate_by_grade = {grade: (cost, days) for grade, cost, days in rate_rows}

    def build_upgrade_steps(grade: int) -> list[tuple[int, float, float]]:
        steps = [(0, 0.0, 0.0)]
        while rate := rate_by_grade.get(grade + len(steps) - 1):
            _, cost, days = steps[-1]
            steps.append((len(steps), cost + rate[0], days + rate[1]))
        return steps

    rows = [(grade, build_upgrade_steps(grade)) for grade in rate_by_grade]
    upgrade_paths = broadcast(
        create_small_df(
            units.sparkSession, rows, f"_grade long, _steps {_STEPS_SCHEMA}"
        )
    )
    can_upgrade = (col("interior_quality") == col("_grade")) & (col(area) > 0)
    steps = coalesce(
        "_steps", expr(f"cast(array(struct(0, 0D, 0D)) AS {_STEPS_SCHEMA})")
    )
    work_cost = when(col("upgrades") > 0, col("cost_per_m2") * col(area)).otherwise(0.0)
    return (
        units.join(upgrade_paths, can_upgrade, "left")
        .select(*units.columns, inline(steps))
        .withColumns(
            {"grade": expr("interior_quality + upgrades"), "work_cost": work_cost}
        )
        .drop("cost_per_m2")
    )
