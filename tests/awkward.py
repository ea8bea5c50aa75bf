"""Generators for small input tables with many edge cases.

All data is synthetic, including the malformed JSON. Rows are duplicated and shuffled,
timestamps fall on and around minute, hour and day boundaries, and the data is skewed so that
one loan accounts for a third of all rows.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql.types import StructType

from loantide.plans import metric_names as names
from loantide.schemas import ALERT_RULES, INPUT_TABLES
from tests import rows
from tests.rows import EPOCH, make_timestamp, to_epoch_micros

HOT_LOAN_ID = 7
IDS = [-3, 0, 2**62, *range(1, 40)]
STATUSES = ["fundraising", "fundraising", "funded", "Funded", " funded", ""]
SECTORS = [
    "Agriculture",
    "Retail",
    "Food",
    "food",
    "Services",
    "",
    "Żegluga",
    "𝒜rts",
    "ｚ",
    "Health",
]
COUNTRIES = ["Kenya", "Rwanda", "kenya ", ""]
NAMES = ["Ada", 'O"Neil \\ \n\t', "名前 🐐"]
AMOUNTS = [
    "0",
    "0.01",
    "1",
    "-1",
    "-5",
    "100",
    "100",
    "800",
    "899.99",
    "900",
    "1000",
    "1050",
    "99999999.99",
]
POSTED_DATES = [
    datetime(2026, 6, 30, 23, 59, 59),
    datetime(2026, 6, 1),
    datetime(2026, 1, 1),
    datetime(2025, 12, 31),
    EPOCH,
]
TIME_OFFSETS = [timedelta(microseconds=n) for n in (-1, 0, 0, 1, 30_500_000)]

MALFORMED_JSON = [
    "",
    "null",
    "[]",
    "7",
    "<html>",
    '{"id":1',
    '{"id":1} x',
    '{"id":1}{"id":2}',
    "{'id':1}",
    '[{"id":1}]',
]


def write_tables(folder: Path, seed: int = 1) -> Path:
    dice = random.Random(seed)
    prior_rows = [_random_source_row(dice, loan_id) for loan_id in dice.sample(IDS, 25)]
    new_ids = sorted(set(IDS) - {row["id"] for row in prior_rows})[:8]
    source_rows = prior_rows[:10] + [
        _random_source_row(dice, loan_id)
        for loan_id in [*(row["id"] for row in prior_rows[10:20]), *new_ids]
    ]
    tables = {
        "source_loans_prior": prior_rows,
        "source_loans": source_rows,
        "alert_rules": _build_rules(),
    }
    for name, generate_rows in (
        ("api_pages", _generate_responses),
        ("change_messages", _generate_messages),
        ("loan_versions", _generate_versions),
        ("monitor_polls", _generate_polls),
        ("metric_samples", _generate_samples),
        (
            "message_repairs",
            lambda dice: _generate_repairs(
                dice, tables["change_messages"], tables["loan_versions"]
            ),
        ),
    ):
        table = list(generate_rows(dice))
        table += dice.choices(table, k=len(table) // 5) + [dice.choice(table)] * 20
        tables[name] = dice.sample(table, len(table))
    for name, table in tables.items():
        schema = INPUT_TABLES[name]
        if name == "loan_versions":
            schema = StructType(
                [field for field in schema if field.name != "topic_partition"]
            )
        rows.write_parquet_file(folder / f"{name}.parquet", schema, table)
    return folder


def _random_loan_id(dice: random.Random) -> int:
    return HOT_LOAN_ID if dice.random() < 1 / 3 else dice.choice(IDS)


def _random_business_fields(dice: random.Random, amount_type: type) -> dict:
    choices = {
        "name": NAMES,
        "status": STATUSES,
        "sector": SECTORS,
        "country": COUNTRIES,
        "posted_date": POSTED_DATES,
    }
    amounts = {
        name: amount_type(dice.choice(AMOUNTS))
        for name in ("funded_amount", "loan_amount")
    }
    return {
        **{name: dice.choice(values) for name, values in choices.items()},
        **amounts,
    }


def _inject_nulls(dice: random.Random, fields: dict) -> dict:
    return {
        name: None if dice.random() < 0.15 else value for name, value in fields.items()
    }


def _random_source_row(dice: random.Random, loan_id: int) -> dict:
    fields = {
        **_random_business_fields(dice, Decimal),
        "updated_at": make_timestamp(days=dice.choice([1, 40]))
        + dice.choice(TIME_OFFSETS),
    }
    fields["posted_date"] += dice.choice(TIME_OFFSETS)
    return rows.make_source_row(loan_id, **_inject_nulls(dice, fields))


def _random_record(dice: random.Random) -> dict | None:
    fields = _random_business_fields(dice, float)
    fields["location"] = {"country": fields.pop("country")}
    fields["posted_date"] = fields["posted_date"].isoformat() + dice.choice(
        ["", "Z", ".25+05:30", ".999999-11:00"]
    )
    edge_cases = [
        *({"id": value} for value in ("12", None, "L-1", 1.5, 2**63, True)),
        *(
            {"loan_amount": value}
            for value in ("12.345", -0.005, 1.005, "n/a", 10**13, [1])
        ),
        *(
            {"posted_date": value}
            for value in ("2026-06-02", "2026-02-30", "soon", "2026-06")
        ),
        *({"name": "🐐" * length} for length in (255, 256)),
        {"location": "nowhere"},
        {"extra": {"id": 5}},
    ]
    overrides = dice.choice(edge_cases) if dice.random() < 0.2 else {}
    return {
        **rows.record(_random_loan_id(dice), **_inject_nulls(dice, fields)),
        **overrides,
    }


def _generate_responses(dice: random.Random):
    for run_id in [-5, *range(1, 22), 10**12]:
        for page in range(dice.choice([0, 1, 1, 1, 1, 2]), dice.randint(2, 7)):
            for attempt in range(1, dice.choice([1, 2, 2, 3, 3, 4, 4, 4, 5, 5])):
                overrides = dice.choice(
                    [
                        *[{}] * 7,
                        {"http_status": 400},
                        {"http_status": None, "body": None},
                        {"body": dice.choice(MALFORMED_JSON)},
                        {
                            "body": dice.choice(
                                [
                                    "{}",
                                    '{"loans":[]}',
                                    '{"loans":{"id":1}}',
                                    '{"loans":[null,3]}',
                                ]
                            )
                        },
                    ]
                )
                loans = [_random_record(dice) for _ in range(dice.randint(1, 4))]
                fetched_at = make_timestamp(days=31, seconds=dice.randrange(10**5))
                yield rows.make_api_response(
                    page,
                    loans,
                    run_id=run_id,
                    attempt=attempt,
                    fetched_at=fetched_at,
                    **overrides,
                )


def _generate_messages(dice: random.Random):
    edge_cases = [
        *({"id": value} for value in ("7", None, 1.5, 2**63, [7])),
        *({"funded_amount": value} for value in ("1.0", True, 3)),
        *({"updated_at": value} for value in ("2026", 1.5, -1, 999_999)),
        *({"tags": value} for value in ([1], "a", {"b": None}, None)),
        {"ID": 3, "__deleted": "TRUE"},
    ]
    for partition in range(3):
        for offset in dice.sample(range(-5, 520), 60):
            fields = _random_business_fields(dice, float)
            fields["posted_date"] = to_epoch_micros(
                fields["posted_date"] + dice.choice(TIME_OFFSETS)
            )
            fields = {
                **_inject_nulls(dice, fields),
                **(dice.choice(edge_cases) if dice.random() < 0.3 else {}),
            }
            loan_id = _random_loan_id(dice)
            payload = rows.make_change_payload(loan_id, **fields)
            key = dice.choice([*[f'{{"id":{loan_id}}}'] * 8, '{"id":1}', None])
            value = dice.choice(
                [
                    *[payload] * 5,
                    f" {payload}\n",
                    rows.make_delete_payload(loan_id),
                    None,
                    dice.choice(MALFORMED_JSON),
                ]
            )
            message_ts = make_timestamp(
                days=30, minutes=dice.randrange(90)
            ) + dice.choice(TIME_OFFSETS)
            yield rows.make_message(
                offset,
                value,
                topic_partition=partition,
                message_ts=message_ts,
                message_key=key,
            )


def _generate_repairs(dice: random.Random, messages: list[dict], versions: list[dict]):
    """Yield repairs targeting all message types, already loaded versions, and offsets no longer in the topic."""
    targets = [
        (row["topic_partition"], row["message_offset"], _random_loan_id(dice))
        for row in dice.sample(messages, 60)
    ]
    targets += [(5, row["_version"], row["id"]) for row in dice.sample(versions, 10)]
    targets += [
        (dice.choice([3, 4]), dice.randrange(500, 540), dice.choice([*IDS, 77, 78]))
        for _ in range(40)
    ]
    for repair_id, (partition, offset, loan_id) in enumerate(
        targets + dice.sample(targets, 20)
    ):
        payload = rows.make_change_payload(loan_id, status=dice.choice(STATUSES))
        value = dice.choice(
            [
                *[payload] * 5,
                rows.make_delete_payload(loan_id),
                None,
                dice.choice(MALFORMED_JSON),
            ]
        )
        yield rows.make_message(
            offset, value, topic_partition=partition, repair_id=repair_id
        )


def _generate_versions(dice: random.Random):
    latest_fields = {}
    for version in range(-20, 480):
        loan_id = _random_loan_id(dice)
        day = dice.choice([-61, -1, 0, 0, 2])
        message_ts = make_timestamp(
            days=day, minutes=dice.choice([0, 60, 70, 81, dice.randrange(900)])
        ) + dice.choice(TIME_OFFSETS)
        if dice.random() < 0.12:
            yield rows.make_delete_row(loan_id, version, message_ts=message_ts)
            continue
        if loan_id not in latest_fields or dice.random() < 0.3:
            latest_fields[loan_id] = _random_business_fields(dice, float)
        updated_at = dice.choice(
            [
                EPOCH,
                *[make_timestamp(days=day, seconds=dice.randrange(-9000, 90_000))] * 9,
            ]
        )
        op = dice.choice("cruuuu")
        yield rows.version(
            loan_id,
            version,
            **latest_fields[loan_id],
            _op=op,
            source_updated_at=updated_at,
            message_ts=message_ts,
        )


def _generate_time_offsets(dice: random.Random, count: int):
    """Yield increasing offsets in seconds around midnight, with occasional gaps of over an hour."""
    seconds = dice.choice([-600, -601.5])
    for _ in range(count):
        yield seconds
        seconds += dice.choices(
            [15, 30, 60, 0.5, 14.5, 300, 420, 4500], [50, 15, 15, 3, 3, 2, 1, 0.5]
        )[0]


def _generate_polls(dice: random.Random):
    edge_case_statuses = [
        None,
        "{}",
        rows.status("PAUSED"),
        rows.status("running"),
        rows.status(tasks=[]),
        rows.status(tasks=["RUNNING", None]),
        rows.status(None, ["FAILED", "RUNNING", "FAILED"]),
        '{"connector":"RUNNING","tasks":{"state":"FAILED"}}',
        *MALFORMED_JSON,
    ]
    for deployment_id, count in ((1, 300), (2, 80), (3, 1), (4, 30)):
        status_json, drift = rows.status(), 0
        for seconds in _generate_time_offsets(dice, count):
            if dice.random() < 0.12:
                status_json = dice.choice(
                    [rows.status(), dice.choice(edge_case_statuses)]
                )
                drift = dice.choice([0, 5, 6, -9, 7])
            max_updated_at = dice.choice(
                [EPOCH, *[make_timestamp(seconds - drift * 24)] * 5]
            )
            probes = _inject_nulls(
                dice,
                {
                    "source_count": 100,
                    "target_count": 100 - drift,
                    "max_updated_at": max_updated_at,
                },
            )
            if deployment_id == 4:
                probes["target_count"] = None
            probes["lag_probe_ok"] = dice.random() < 0.9
            connector_fields = {
                "connector": dice.choice(["feed", 'a"b']),
                "status_json": status_json,
            }
            yield rows.make_poll_row(
                seconds, deployment_id=deployment_id, **probes, **connector_fields
            )


def _generate_samples(dice: random.Random):
    values_by_metric = {
        names.DRIFT: [0, 3, 5, 6, -6, 9],
        names.LAG: [60, 120, 120.5, 500],
        names.CONNECTOR_STATE: [1, 1, 0, 0.5],
        names.SOURCE_UP: [0, 1, 2],
        names.MEMORY: [1e9, 2e9],
        names.SOURCE_ROWS: [5, 6],
        names.INSERTED_ROWS: [0, 0, 0, 40],
        names.BROKER_BYTES: [0, 1, 1000],
    }
    yield rows.sample(names.DRIFT, 10, 9, deployment_id=3)
    for deployment_id, metrics, labels in (
        (1, values_by_metric, ["", 'a="1"']),
        (2, [names.LAG, names.MEMORY], ['a="1"']),
    ):
        for metric, label in (
            (metric, label) for metric in metrics for label in labels
        ):
            base_value = dice.choice(values_by_metric[metric])
            total = dice.choice([-3, 0, 500])
            for seconds in _generate_time_offsets(dice, dice.randint(40, 120)):
                base_value = (
                    dice.choice(values_by_metric[metric])
                    if dice.random() < 0.06
                    else base_value
                )
                total = base_value if dice.random() < 0.03 else total + base_value
                value = total if metric in names.COUNTERS else base_value
                value = (
                    dice.choice([None, math.nan, math.inf, -math.inf])
                    if dice.random() < 0.04
                    else value
                )
                yield rows.sample(
                    metric, seconds, value, deployment_id=deployment_id, labels=label
                )


def _build_rules() -> list[dict]:
    rules = [
        (
            "drift",
            "A",
            "Shared",
            names.DRIFT,
            "abs",
            "gt",
            5,
            300,
            "NoData",
            "Error",
            "warning",
        ),
        (
            "lag",
            "A",
            "Shared",
            names.LAG,
            "last",
            "gt",
            120,
            90,
            "Alerting",
            "Error",
            None,
        ),
        (
            "connector_down",
            "A",
            "Down",
            names.CONNECTOR_STATE,
            "min",
            "lt",
            1,
            120,
            "Alerting",
            "Alerting",
            "critical",
        ),
        (
            "stall",
            "B",
            "Shared",
            names.INSERTED_ROWS,
            "rate",
            "lt",
            1e-4,
            60,
            "NoData",
            "Alerting",
            "warning",
        ),
        (
            "total",
            "B",
            "Total",
            names.INSERTED_ROWS,
            "last",
            "gt",
            400,
            0,
            "NoData",
            "Error",
            "warning",
        ),
        (
            "lowest",
            "B",
            "Lowest",
            names.SOURCE_UP,
            "min",
            "lt",
            2,
            1500,
            "NoData",
            "Error",
            "warning",
        ),
        (
            "absent",
            "B",
            "Absent",
            "no_such_metric",
            "last",
            "gt",
            0,
            0,
            "Alerting",
            "Error",
            "warning",
        ),
        (
            "unreadable",
            "B",
            "Unreadable",
            names.DRIFT,
            "median",
            "gt",
            0,
            0,
            "Alerting",
            "Error",
            "warning",
        ),
        (
            "incomparable",
            "B",
            "Incomparable",
            names.DRIFT,
            "last",
            "eq",
            0,
            0,
            "Alerting",
            "Error",
            "warning",
        ),
    ]
    return [dict(zip(ALERT_RULES.names, rule)) for rule in rules]
