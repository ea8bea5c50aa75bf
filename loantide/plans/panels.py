"""Panel data for the operations dashboard."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.functions.numbers import is_finite
from loantide.functions.times import MINUTE, timestamp_literal, step_ceil
from loantide.operators.combine import union_by_name
from loantide.operators.lookup import create_literal_df, materialise_join_side
from loantide.plans import metric_names as names
from loantide.plans.series import (
    LOOKBACK_SECONDS,
    SERIES_KEY,
    compute_counter_rates,
    get_latest_samples_by_step,
    filter_metrics,
    get_observed_step_range,
    filter_to_observed_steps,
    with_ticks,
)
from loantide.schemas import BOOLEAN, TEXT, struct


@dataclass(frozen=True)
class Panel:
    """Display settings for one metric on a panel.

    ``rate`` shows the one-minute rate instead of the value, ``chart`` shows a time series instead of
    the latest value, and ``worst`` shows the minimum across a deployment's series instead of each one.
    """

    panel: str
    metric: str
    rate: bool = False
    chart: bool = False
    worst: bool = False


PANELS = (
    Panel("broker_bytes", names.BROKER_BYTES, rate=True, chart=True),
    Panel("broker_requests", names.BROKER_REQUESTS, rate=True, chart=True),
    Panel("memory", names.MEMORY, chart=True),
    Panel("row_counts", names.SOURCE_ROWS, chart=True),
    Panel("row_counts", names.TARGET_ROWS, chart=True),
    Panel("active_queries", names.ACTIVE_QUERIES),
    Panel("inserted_total", names.INSERTED_ROWS),
    Panel("insert_rate", names.INSERTED_ROWS, rate=True),
    Panel("drift", names.DRIFT),
    Panel("lag", names.LAG),
    Panel("source_up", names.SOURCE_UP),
    Panel("connector", names.CONNECTOR_STATE, worst=True),
)
_PANEL_SCHEMA = struct(
    panel=TEXT, metric=TEXT, rate=BOOLEAN, chart=BOOLEAN, worst=BOOLEAN
)


@dataclass(frozen=True)
class ThresholdBands:
    """A metric's base colour, its colour at or above each of the ``thresholds``, and captions for specific values."""

    lowest: str
    thresholds: Mapping[float, str]
    captions: Mapping[float, str] = field(default_factory=dict)


COLOURS = ("green", "orange", "red")
THRESHOLD_BANDS = {
    names.DRIFT: ThresholdBands("green", {3: "orange", 6: "red"}),
    names.LAG: ThresholdBands("green", {60: "orange", 120: "red"}),
    names.CONNECTOR_STATE: ThresholdBands(
        "red", {1: "green"}, {0: "DOWN", 1: "RUNNING"}
    ),
    names.SOURCE_UP: ThresholdBands("red", {1: "green"}, {0: "DOWN", 1: "UP"}),
}


def resample_gauges(
    samples_df: DataFrame,
    metrics: Sequence[str],
    start: datetime | None = None,
    end: datetime | None = None,
    step_seconds: int = MINUTE,
) -> DataFrame:
    """Resample gauges to a fixed step over each deployment's observed range, bounded by ``start`` and ``end`` if set."""
    filtered_df = filter_metrics(samples_df, metrics)
    in_range = F.lit(True)
    if start is not None:
        filtered_df = filtered_df.filter(
            F.col("ts")
            > timestamp_literal(start)
            - F.make_dt_interval(secs=F.lit(LOOKBACK_SECONDS))
        )
        in_range &= F.col("tick") >= timestamp_literal(start)
    if end is not None:
        filtered_df = filtered_df.filter(F.col("ts") <= timestamp_literal(end))
        in_range &= F.col("tick") <= timestamp_literal(end)
    resampled_df = filter_to_observed_steps(
        get_latest_samples_by_step(filtered_df, step_seconds), samples_df, step_seconds
    )
    return with_ticks(resampled_df, step_seconds).filter(in_range)


def get_worst_connector_state(samples_df: DataFrame) -> DataFrame:
    """Return the minimum state across reporting connectors, per deployment and minute."""
    states_df = get_latest_samples_by_step(
        filter_metrics(samples_df, [names.CONNECTOR_STATE])
    ).filter(F.col("value").isNotNull())
    min_states_df = states_df.groupBy("deployment_id", "step").agg(
        F.min("value").alias("min_state"),
        F.count("*").alias("reporting"),
        F.count_if(F.col("value") < 1).alias("down"),
    )
    return with_ticks(filter_to_observed_steps(min_states_df, samples_df))


def summarize_colour_bands(
    samples_df: DataFrame,
    bands_by_metric: Mapping[str, ThresholdBands] = THRESHOLD_BANDS,
) -> DataFrame:
    """Return each series' latest value with its colour and caption, and its sample count per colour."""
    metric, value = F.col("metric"), F.col("value")
    colour = caption = F.lit(None).cast("string")
    for name, bands in bands_by_metric.items():
        colour = F.when(metric == name, _get_band_colour(value, bands)).otherwise(
            colour
        )
        for caption_value, caption_text in bands.captions.items():
            caption = F.when(
                (metric == name) & (value == caption_value), caption_text
            ).otherwise(caption)
    counts = {f"{name}_samples": F.count_if(colour == name) for name in COLOURS}
    return (
        filter_metrics(samples_df, list(bands_by_metric))
        .filter(is_finite(value))
        .distinct()
        .groupBy(*SERIES_KEY)
        .agg(
            F.max_by(value, "ts").alias("value"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .select(
            *SERIES_KEY, value, colour.alias("band"), caption.alias("caption"), *counts
        )
    )


def _get_band_colour(value: Column, bands: ThresholdBands) -> Column:
    colour = F.lit(bands.lowest)
    for threshold, name in sorted(bands.thresholds.items()):
        colour = F.when(value >= threshold, name).otherwise(colour)
    return colour


def build_panel_data(
    samples_df: DataFrame, minutes: int = 30, panels: Sequence[Panel] = PANELS
) -> DataFrame:
    """Build every panel's data for the last ``minutes`` of each deployment.

    Older samples are filtered out during the scan, so only those needed for the displayed range are shuffled.
    """
    last_steps_df = materialise_join_side(
        get_observed_step_range(samples_df).drop("first_step")
    )
    step = F.col("step")
    last_step = F.col("last_step")
    recent_df = samples_df.join(last_steps_df, "deployment_id").filter(
        step_ceil("ts") > last_step - (minutes + LOOKBACK_SECONDS // MINUTE)
    )
    gauges_df = get_latest_samples_by_step(
        filter_metrics(recent_df, [panel.metric for panel in panels if not panel.rate])
    )
    rates_df = compute_counter_rates(
        filter_metrics(recent_df, [panel.metric for panel in panels if panel.rate]),
        [MINUTE],
    )
    values_df = union_by_name(
        gauges_df.select(*SERIES_KEY, step, "value", F.lit(False).alias("rate")),
        rates_df.select(
            *SERIES_KEY, step, F.col("rate").alias("value"), F.lit(True).alias("rate")
        ),
    )
    settings_df = create_literal_df(
        samples_df.sparkSession, [asdict(panel) for panel in panels], _PANEL_SCHEMA
    )
    panel_series_key = ("deployment_id", "panel", "metric", "labels")
    return (
        values_df.join(last_steps_df, "deployment_id")
        .filter(
            F.col("value").isNotNull()
            & step.between(last_step - (minutes - 1), last_step)
        )
        .join(F.broadcast(settings_df), ["metric", "rate"])
        .withColumn("labels", F.when(F.col("worst"), "").otherwise(F.col("labels")))
        .groupBy(*panel_series_key, F.when(F.col("chart"), step))
        .agg(F.min(F.struct(-step, "value", step)).alias("latest_lowest"))
        .select(*panel_series_key, "latest_lowest.step", "latest_lowest.value")
        .transform(with_ticks)
    )
