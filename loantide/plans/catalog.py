"""Column catalog with lineage, PII flags, quality check counts and profiling statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, NumericType, StructField

from loantide.operators.combine import union_by_name
from loantide.plans.models import get_pii_columns
from loantide.plans.quality import Check
from loantide.schemas import TEXT, TIME

UPSTREAM_MODELS = {
    "staged": "raw",
    "enriched": "staged",
    "sector_mart": "enriched",
    "feature_mart": "enriched",
}

# HyperLogLog sketches with 2^15 registers estimate distinct counts with a standard error of about 0.6%.
SKETCH_BITS = 15


def column_catalog(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Profile each model in a single pass and return one row per column.

    Names, types and tags come from the model's schema. ``default_count`` counts the values '', 0
    and 1970-01-01, which may mask nulls in the source.
    """
    check_counts = Counter((check.model, check.columns[0]) for check in checks)

    def profile_column(model: str, field: StructField) -> Column:
        value = F.col(field.name)
        hashed = F.xxhash64(
            value if isinstance(field.dataType, AtomicType) else F.to_json(value)
        )
        profile = {
            "model": F.lit(model),
            "column_name": F.lit(field.name),
            "built_from": F.lit(UPSTREAM_MODELS.get(model)).cast("string"),
            "data_type": F.lit(field.dataType.simpleString()),
            "is_personal": F.lit(field.name in get_pii_columns(models[model])),
            "checks": F.lit(check_counts[model, field.name]),
            "row_count": F.count("*"),
            "null_count": F.count_if(value.isNull()),
            "default_count": F.count_if(_is_default(field)),
            "distinct_values": F.hll_sketch_estimate(
                F.hll_sketch_agg(F.when(value.isNotNull(), hashed), SKETCH_BITS)
            ),
        }
        return F.struct(*(expr.alias(name) for name, expr in profile.items()))

    def profile_model(model: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.array(*(profile_column(model, field) for field in df.schema)).alias(
                "entries"
            )
        )

    return union_by_name(
        *(profile_model(model, df) for model, df in models.items())
    ).select(F.inline("entries"))


def _is_default(field: StructField) -> Column:
    if field.dataType == TEXT:
        return F.col(field.name) == ""
    if field.dataType == TIME:
        return F.unix_micros(field.name) == 0
    return (
        F.col(field.name) == 0
        if isinstance(field.dataType, NumericType)
        else F.lit(False)
    )
