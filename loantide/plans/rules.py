"""Alert rule definitions, built-in rules, and loading rules from a table."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loantide.functions.times import MINUTE
from loantide.operators.lookup import create_literal_df
from loantide.plans import metric_names as names
from loantide.plans.polls import MAX_DRIFT, MAX_LAG_SECONDS
from loantide.schemas import ALERT_RULES, BOOLEAN, INT

logger = logging.getLogger(__name__)

READINGS = ("last", "abs", "min", "rate")
COMPARISONS = ("gt", "lt")
ALERTING = "Alerting"

# Rules are hand-written configuration broadcast to every task, so their number is capped.
MAX_RULES = 100_000


@dataclass(frozen=True)
class AlertRule:
    """A rule that fires when a reading of ``metric`` stays strictly above or below ``threshold`` for ``for_seconds``.

    The reading is a series' ``last`` value, its absolute value (``abs``), its five-minute ``rate``,
    or the ``min`` across a deployment's series. A minute with no data or a failed scrape
    counts as a breach if the corresponding policy is 'Alerting'. With ``per_deployment``, which ``min``
    implies, every deployment has exactly one alert instance, even if it lacks the metric.
    """

    rule_uid: str
    metric: str
    reading: str
    comparison: str
    threshold: float
    for_seconds: int
    title: str
    folder: str = "Replication"
    no_data_state: str = "NoData"
    error_state: str = "Error"
    severity: str | None = "warning"
    per_deployment: bool = False

    @property
    def hold(self) -> int:
        """The pending period before a breach fires, in minutes."""
        return max(math.ceil(self.for_seconds / MINUTE), 0)

    @property
    def merges_series(self) -> bool:
        """Whether a deployment's series are aggregated into one alert instance."""
        return self.per_deployment or self.reading == "min"


def row_drift(threshold: float = MAX_DRIFT, for_seconds: int = 5 * MINUTE) -> AlertRule:
    """Build a rule that fires when source and target row counts drift in either direction."""
    return AlertRule(
        "row_drift",
        names.DRIFT,
        "abs",
        "gt",
        threshold,
        for_seconds,
        "Row counts differ",
    )


def replication_lag(
    threshold: float = MAX_LAG_SECONDS, for_seconds: int = 5 * MINUTE
) -> AlertRule:
    """Build a rule that fires when the latest replicated row is stale."""
    return AlertRule(
        "replication_lag",
        names.LAG,
        "last",
        "gt",
        threshold,
        for_seconds,
        "Replica is stale",
    )


def connector_down(threshold: float = 1, for_seconds: int = 2 * MINUTE) -> AlertRule:
    """Build a rule that fires when any connector is not running or none reports its state."""
    policies = {
        "no_data_state": ALERTING,
        "error_state": ALERTING,
        "severity": "critical",
    }
    return AlertRule(
        "connector_down",
        names.CONNECTOR_STATE,
        "min",
        "lt",
        threshold,
        for_seconds,
        "Connector is down",
        **policies,
    )


def ingestion_stalled(
    threshold: float = 0.0001, for_seconds: int = 5 * MINUTE
) -> AlertRule:
    """Build a rule that fires when the warehouse insert rate is near zero."""
    return AlertRule(
        "ingestion_stalled",
        names.INSERTED_ROWS,
        "rate",
        "lt",
        threshold,
        for_seconds,
        "No rows arrive",
    )


BUILT_IN_RULES = (row_drift(), replication_lag(), connector_down(), ingestion_stalled())


def load_rules(rules_df: DataFrame) -> list[AlertRule]:
    """Load rules from an ``alert_rules`` table, logging and skipping any that cannot be evaluated."""
    rows = rules_df.select(*ALERT_RULES.names).take(MAX_RULES + 1)
    if len(rows) > MAX_RULES:
        raise ValueError(
            f"More than {MAX_RULES} alert rules; evaluate them in several sets"
        )
    rules = []
    for rule in (AlertRule(**row.asDict()) for row in rows):
        if rule.reading in READINGS and rule.comparison in COMPARISONS:
            rules.append(rule)
        else:
            logger.warning(
                "Skipping rule %s: cannot read %r %r",
                rule.rule_uid,
                rule.reading,
                rule.comparison,
            )
    return rules


def build_rule_table(spark: SparkSession, rules: Sequence[AlertRule]) -> DataFrame:
    """Build a broadcast lookup table of the rules, including ``hold`` and ``merges_series``."""
    schema = (
        StructType(list(ALERT_RULES)).add("hold", INT).add("merges_series", BOOLEAN)
    )
    rows = [
        {**asdict(rule), "hold": rule.hold, "merges_series": rule.merges_series}
        for rule in rules
    ]
    return F.broadcast(create_literal_df(spark, rows, schema))
