"""Data quality checks. Each check selects violations and passes if there are none."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.operators.combine import union_by_name
from loantide.operators.lookup import create_literal_df
from loantide.plans.features import LABEL
from loantide.plans.models import ALMOST_FUNDED, FULLY_FUNDED, NEEDS_FUNDING
from loantide.schemas import INT, TEXT, struct

# Valid loan statuses.
LOAN_STATUSES = (
    "funded",
    "fundraising",
    "in_repayment",
    "defaulted",
    "refunded",
    "expired",
)


def find_nulls(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in ``columns``, with that column's total null count."""
    null_column_names = F.array(
        *(F.when(F.col(name).isNull(), name) for name in columns)
    )
    nulls_df = df.select(F.explode(null_column_names).alias("column_name"), key).filter(
        F.col("column_name").isNotNull()
    )
    null_counts_df = nulls_df.groupBy("column_name").agg(
        F.count("*").alias("column_failures")
    )
    # Safe to broadcast: there is at most one row per checked column.
    return nulls_df.join(F.broadcast(null_counts_df), "column_name")


def find_duplicate_values(
    df: DataFrame, column: str, **distinct_counts: str
) -> DataFrame:
    """Return the duplicated non-null values of ``column``, with distinct counts of other columns."""
    counts = (
        F.count_distinct(other_column).alias(name)
        for name, other_column in distinct_counts.items()
    )
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("row_count"), *counts)
        .filter(F.col("row_count") > 1)
    )


def find_unaccepted_values(df: DataFrame, column: str, accepted: Sequence) -> DataFrame:
    """Return the non-null values that are not in ``accepted``, with their row counts."""
    return (
        df.filter(~F.col(column).isin(*accepted))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )


def find_failing_rows(
    df: DataFrame, condition: Column | str, *output_columns: str
) -> DataFrame:
    """Return the rows that match a failure condition, given as a Column or a SQL expression."""
    return df.filter(condition).select(*(output_columns or df.columns))


@dataclass(frozen=True)
class Check:
    """A named check on one model, reported under the first of the ``columns`` it reads."""

    name: str
    model: str
    columns: Sequence[str]


@dataclass(frozen=True)
class RowCheck(Check):
    """Counts the rows matching ``failing`` or, with ``per_value``, the distinct values of its first column in them."""

    failing: Callable[[], Column]
    per_value: bool = False


@dataclass(frozen=True)
class TableCheck(Check):
    """Counts one failure per row returned by applying ``failures`` to the whole model."""

    failures: Callable[[DataFrame], DataFrame]


def row_check(
    name: str, model: str, columns: Sequence[str], failure_condition: str
) -> Check:
    """Create a check that counts one failure per row matching the SQL ``failure_condition``."""
    return RowCheck(name, model, columns, lambda: F.expr(failure_condition))


def not_null(model: str, column: str) -> Check:
    """Create a check that counts one failure per row where ``column`` is null."""
    return row_check("not_null", model, [column], f"`{column}` IS NULL")


def unique(model: str, column: str) -> Check:
    """Create a check that counts one failure per duplicated value."""
    return TableCheck(
        "unique", model, [column], lambda df: find_duplicate_values(df, column)
    )


def accepted_values(model: str, column: str, accepted: Sequence) -> Check:
    """Create a check that counts one failure per distinct value not in ``accepted``."""
    return RowCheck(
        "accepted_values",
        model,
        [column],
        lambda: ~F.col(column).isin(*accepted),
        per_value=True,
    )


def non_negative(model: str, column: str) -> Check:
    """Create a check that counts one failure per row where ``column`` is negative."""
    return row_check("non_negative", model, [column], f"`{column}` < 0")


MODEL_CHECKS = (
    not_null("raw", "id"),
    unique("staged", "loan_id"),
    not_null("staged", "loan_id"),
    not_null("staged", "loan_status"),
    accepted_values("staged", "loan_status", LOAN_STATUSES),
    not_null("staged", "loan_amount"),
    non_negative("staged", "loan_amount"),
    not_null("enriched", "funding_tier"),
    accepted_values(
        "enriched", "funding_tier", (FULLY_FUNDED, ALMOST_FUNDED, NEEDS_FUNDING)
    ),
    not_null("sector_mart", "country"),
    not_null("sector_mart", "total_loan_volume"),
    unique("feature_mart", "loan_id"),
    not_null("feature_mart", "loan_id"),
    not_null("feature_mart", LABEL),
    accepted_values("feature_mart", LABEL, (0, 1)),
)


def check_report(
    models: Mapping[str, DataFrame],
    checks: Sequence[Check] = MODEL_CHECKS,
    within: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per check with its failure count. A model's row checks share one filtered scan.

    ``within`` maps a model to another that only adds columns to it, so its row checks can share that model's scan.
    """
    within = within or {}
    schema = struct(number=INT, check_name=TEXT, model=TEXT, column_name=TEXT)
    check_metadata = []
    count_dfs = []
    row_checks_by_model = {}
    for index, check in enumerate(checks):
        check_metadata.append(
            dict(zip(schema.names, (index, check.name, check.model, check.columns[0])))
        )
        if isinstance(check, RowCheck):
            row_checks_by_model.setdefault(within.get(check.model, check.model), {})[
                index
            ] = check
        else:
            count_dfs.append(
                _aggregate_counts(
                    check.failures(models[check.model]), {index: F.count("*")}
                )
            )
    for model, row_checks in row_checks_by_model.items():
        failing_df = models[model].filter(
            reduce(operator.or_, (check.failing() for check in row_checks.values()))
        )
        count_dfs.append(
            _aggregate_counts(
                failing_df,
                {index: _count_failures(check) for index, check in row_checks.items()},
            )
        )
    return (
        create_literal_df(count_dfs[0].sparkSession, check_metadata, schema)
        .join(union_by_name(*count_dfs), "number")
        .select(
            "check_name",
            "model",
            "column_name",
            "failures",
            (F.col("failures") == 0).alias("passed"),
        )
    )


def _count_failures(check: RowCheck) -> Column:
    if check.per_value:
        return F.count_distinct(F.when(check.failing(), F.col(check.columns[0])))
    return F.count_if(check.failing())


def _aggregate_counts(df: DataFrame, counts: Mapping[int, Column]) -> DataFrame:
    count_structs = (
        F.struct(F.lit(index).alias("number"), count.alias("failures"))
        for index, count in counts.items()
    )
    return df.agg(F.array(*count_structs).alias("counts")).select(F.inline("counts"))
