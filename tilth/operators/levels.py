"""Decompose overlapping series into a daily level per group and an offset per member."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    greatest,
    lit,
    try_divide,
)

from tilth.workspace import materialise

# Maximum number of elements per matrix (32 MB) for a group to be solved within a single task.
MAX_MATRIX_CELLS = 4_000_000
CONVERGENCE_TOLERANCE = 1e-10
MAX_ITERATIONS = 1000

_MEMBER_KEY = ["group_id", "member_id"]
_DAY_KEY = ["group_id", "date"]
_COLUMNS = [*_MEMBER_KEY, "date", "value"]


def fit_levels(
    observations: DataFrame, penalty: float = 1.0, max_cells: int = MAX_MATRIX_CELLS
) -> DataFrame:
    """Add ``offset`` and ``level`` to rows of ``group_id``, ``member_id``, ``date`` and ``value``.

    Per group, the fit minimises the sum of (value - level - offset)² plus ``penalty`` times the sum of
    the members' offset². Group sizes are computed first. Groups that fit in ``max_cells`` are solved
    directly, in parallel; larger ones converge to the same minimum using joins and aggregations.
    """
    observations = materialise(observations.select(_COLUMNS))
    num_members = count_distinct("member_id")
    num_cells = num_members * greatest(
        num_members, datediff(F.max("date"), F.min("date")) + 1
    )
    large_groups = (
        observations.groupBy("group_id")
        .agg(num_cells.alias("cells"))
        .filter(col("cells") > max_cells)
    )
    if large_groups.isEmpty():
        return _solve_directly(observations, penalty)
    return _solve_directly(
        observations.join(large_groups, "group_id", "left_anti"), penalty
    ).unionByName(
        _solve_iteratively(
            materialise(observations.join(large_groups, "group_id", "left_semi")),
            penalty,
        )
    )


def _solve_directly(observations: DataFrame, penalty: float) -> DataFrame:
    def solve_group(group: pa.Table) -> pa.Table:
        member_idx = np.unique(group["member_id"].to_numpy(), return_inverse=True)[1]
        day_idx = np.unique(group["date"].to_numpy(), return_inverse=True)[1]
        values = group["value"].to_numpy()
        incidence = np.zeros((member_idx.max() + 1, day_idx.max() + 1))
        incidence[member_idx, day_idx] = 1
        members_per_day = incidence.sum(axis=0)
        # Each day's level is the mean of value - offset; substituting it gives a linear system in the offsets.
        system = (
            np.diag(incidence.sum(axis=1) + penalty)
            - (incidence / members_per_day) @ incidence.T
        )
        offsets = np.linalg.solve(
            system,
            np.bincount(
                member_idx,
                values - (np.bincount(day_idx, values) / members_per_day)[day_idx],
            ),
        )
        levels = np.bincount(day_idx, values - offsets[member_idx]) / members_per_day
        return group.append_column(
            "offset", pa.array(offsets[member_idx])
        ).append_column("level", pa.array(levels[day_idx]))

    schema = observations.withColumns(
        dict.fromkeys(("offset", "level"), lit(None).cast("double"))
    ).schema
    return observations.groupBy("group_id").applyInArrow(solve_group, schema)


def _solve_iteratively(observations: DataFrame, penalty: float) -> DataFrame:
    """Solve the same system for all groups at once using Jacobi-preconditioned conjugate gradients."""

    def sum_demeaned_by_member(
        df: DataFrame, column: str, *extra_aggregates: Column
    ) -> DataFrame:
        daily_means = df.groupBy(_DAY_KEY).agg(
            avg(column).alias("day_mean"), count("*").alias("reporting")
        )
        demeaned_sum = F.sum(col(column) - col("day_mean")).alias("net")
        return (
            df.join(daily_means, _DAY_KEY)
            .groupBy(_MEMBER_KEY)
            .agg(demeaned_sum, *extra_aggregates)
        )

    residual, direction, matvec, diagonal = map(
        col, ("residual", "direction", "image", "diagonal")
    )
    state = materialise(
        sum_demeaned_by_member(
            observations,
            "value",
            (F.sum(1 - 1 / col("reporting")) + penalty).alias("diagonal"),
        )
        .withColumnRenamed("net", "residual")
        .withColumns({"offset": lit(0.0), "direction": residual / diagonal})
    )
    for _ in range(MAX_ITERATIONS):
        if state.filter(F.abs(residual) > CONVERGENCE_TOLERANCE * diagonal).isEmpty():
            break
        direction_sums = sum_demeaned_by_member(
            observations.join(state, _MEMBER_KEY), "direction"
        )
        matvec_df = materialise(
            state.join(direction_sums, _MEMBER_KEY).withColumn(
                "image", col("net") + penalty * direction
            )
        )
        # These inner products give both the step size and the next residual's preconditioned squared norm.
        inner_products = matvec_df.groupBy("group_id").agg(
            F.sum(residual * residual / diagonal).alias("size"),
            F.sum(direction * matvec).alias("curvature"),
            F.sum(residual * matvec / diagonal).alias("mixed"),
            F.sum(matvec * matvec / diagonal).alias("image_size"),
        )
        alpha = coalesce(try_divide("size", "curvature"), lit(0.0))
        next_squared_norm = (
            col("size") - 2 * alpha * col("mixed") + alpha * alpha * col("image_size")
        )
        beta = coalesce(try_divide(next_squared_norm, "size"), lit(0.0))
        state = materialise(
            matvec_df.join(inner_products, "group_id").select(
                *_MEMBER_KEY,
                diagonal,
                (col("offset") + alpha * direction).alias("offset"),
                (residual - alpha * matvec).alias("residual"),
                ((residual - alpha * matvec) / diagonal + beta * direction).alias(
                    "direction"
                ),
            )
        )
    else:
        raise RuntimeError(f"the offsets did not settle in {MAX_ITERATIONS} steps")
    fitted = observations.join(state.select(*_MEMBER_KEY, "offset"), _MEMBER_KEY)
    levels = fitted.groupBy(_DAY_KEY).agg(
        avg(col("value") - col("offset")).alias("level")
    )
    return fitted.join(levels, _DAY_KEY)
