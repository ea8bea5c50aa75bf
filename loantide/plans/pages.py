"""Parse raw API responses into typed, validated loan records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.functions.documents import parse_json_object
from loantide.functions.times import parse_iso_time
from loantide.operators.ranking import first_per_key
from loantide.schemas import AMOUNT_COLUMNS, BUSINESS_COLUMNS, MONEY

MAX_ATTEMPTS = 3
RESPONSE_KEY = ("run_id", "page", "attempt")

# Values are read as strings first, to distinguish a value of the wrong type from a missing one.
RECORD_SCHEMA = """struct<
    id string, name string, status string, funded_amount string, loan_amount string, activity string,
    sector string, location struct<country string, town string>, posted_date string>"""

# Maximum lengths of the source table's text columns, in characters.
TEXT_LIMITS = {
    "name": 255,
    "status": 50,
    "activity": 150,
    "sector": 150,
    "country": 150,
    "town": 150,
}


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each response body and validate its records.

    ``readable`` is true if the request succeeded and returned a JSON object. ``loans`` holds the
    typed records, ``records`` counts them and ``invalid_records`` counts those the source table would
    reject. ``reason`` lists the validation errors; ``body`` is kept only if there are any.
    """
    body = F.when(F.col("http_status") < 400, F.col("body"))
    raw_records = F.col("document.loans").try_cast(f"array<{RECORD_SCHEMA}>")
    errors = F.array_compact("loans.problem")
    return (
        responses_df.withColumn(
            "document", parse_json_object(body, "struct<loans variant>")
        )
        # Explode a one-element array so the casts are not re-evaluated for every column that uses them.
        .withColumn(
            "loans",
            F.explode(
                F.array(
                    F.transform(
                        F.transform(raw_records, _cast_record), _validate_record
                    )
                )
            ),
        ).select(
            *RESPONSE_KEY,
            "fetched_at",
            F.col("document").isNotNull().alias("readable"),
            "loans",
            F.coalesce(F.array_size("loans"), F.lit(0)).alias("records"),
            F.coalesce(F.array_size(errors), F.lit(0)).alias("invalid_records"),
            F.array_join(F.array_distinct(errors), "; ").alias("reason"),
            F.when(F.array_size(errors) > 0, F.col("body")).alias("body"),
        )
    )


def _cast_record(raw: Column) -> Column:
    """Pair a raw record with its values cast to the source table's types. Failed casts yield null."""
    raw_values = {
        name: raw["location"][name] if name in ("country", "town") else raw[name]
        for name in ("id", *BUSINESS_COLUMNS)
    }
    typed_values = {
        **raw_values,
        "id": raw_values["id"].try_cast("long"),
        **{name: raw_values[name].try_cast(MONEY) for name in AMOUNT_COLUMNS},
        "posted_date": parse_iso_time(raw_values["posted_date"]),
    }
    return F.struct(
        raw.alias("raw"),
        F.struct(*(value.alias(name) for name, value in typed_values.items())).alias(
            "typed"
        ),
    )


def _validate_record(record: Column) -> Column:
    """Return a record's typed values and its first validation error, if any, as ``problem``."""
    raw, typed = record["raw"], record["typed"]
    error = F.when(typed["id"].isNull(), "id is missing or not an integer")
    for name, limit in TEXT_LIMITS.items():
        error = error.when(
            F.length(typed[name]) > limit, f"{name} is longer than {limit} characters"
        )
    for name in (*AMOUNT_COLUMNS, "posted_date"):
        error = error.when(
            raw[name].isNotNull() & typed[name].isNull(),
            f"{name} does not fit its type",
        )
    return F.struct(typed.alias("typed"), error.alias("problem"))


def deduplicate_responses(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate parsed responses by run, page and attempt."""
    return parsed_df.dropDuplicates(list(RESPONSE_KEY))


def flatten_records(parsed_df: DataFrame) -> DataFrame:
    """Explode responses into one row per record, with its position ``pos`` on the page."""
    records_df = parsed_df.select(
        *RESPONSE_KEY, "fetched_at", F.posexplode("loans").alias("pos", "record")
    )
    return records_df.select(*RESPONSE_KEY, "fetched_at", "pos", "record.typed.*")


def page_verdicts(parsed_df: DataFrame) -> DataFrame:
    """Return whether each non-empty page is accepted. A page with any invalid record is rejected in full."""
    is_accepted = F.col("invalid_records") == 0
    return parsed_df.filter(F.col("records") > 0).select(
        *RESPONSE_KEY,
        "records",
        "invalid_records",
        is_accepted.alias("accepted"),
        F.when(is_accepted, F.col("records")).otherwise(0).alias("ingested"),
    )


def get_rejected_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected pages, with the reason and the original body so they can be repaired."""
    rejected_df = parsed_df.filter(F.col("invalid_records") > 0)
    return rejected_df.select(
        *RESPONSE_KEY, "fetched_at", "records", "invalid_records", "reason", "body"
    )


def select_page_responses(parsed_df: DataFrame) -> DataFrame:
    """Return one row per requested page: its first successful attempt, or any attempt if it ``failed``.

    A page is ``filled`` if its successful response contains records.
    """
    is_successful = F.col("readable") & F.col("attempt").between(1, MAX_ATTEMPTS)
    flagged_df = parsed_df.withColumns(
        {"failed": ~is_successful, "filled": is_successful & (F.col("records") > 0)}
    )
    return first_per_key(
        flagged_df, ["run_id", "page"], [F.asc("failed"), F.asc("attempt")]
    )


def find_stop_pages(responses_df: DataFrame) -> DataFrame:
    """Return each run's first page that is not ``filled``, and its ``outcome``: 'failed' or 'complete'.

    That page may not have been recorded at all, so page 1 and the page after every filled
    page are added as candidates. This avoids sorting a run, however long it is.
    """
    next_page = F.when(F.col("filled"), F.col("page").cast("long") + 1)
    candidates_df = responses_df.select(
        "run_id", F.explode(F.array(F.lit(1), next_page)).alias("page")
    )
    outcome = F.when(F.min_by("failed", "page"), "failed").otherwise("complete")
    return (
        responses_df.select("run_id", "page", "filled", "failed")
        .unionByName(
            candidates_df.withColumns({"filled": F.lit(False), "failed": F.lit(False)})
        )
        .filter(F.col("page") >= 1)
        .groupBy("run_id", "page")
        .agg(F.bool_or("filled").alias("filled"), F.bool_or("failed").alias("failed"))
        .filter(~F.col("filled"))
        .groupBy("run_id")
        .agg(F.min("page").alias("stop_page"), outcome.alias("outcome"))
    )


def _was_read() -> Column:
    return (F.col("page") >= 1) & (F.col("page") < F.col("stop_page"))


def get_pages_read(responses_df: DataFrame, stop_pages_df: DataFrame) -> DataFrame:
    """Return the responses for the pages that each run read before its stop page."""
    return (
        responses_df.join(stop_pages_df, "run_id")
        .filter(_was_read())
        .select(*responses_df.columns)
    )


def get_accepted_records(pages_df: DataFrame) -> DataFrame:
    """Return the records from the pages read, excluding pages with any invalid record."""
    return flatten_records(pages_df.filter(F.col("invalid_records") == 0))


def compute_run_totals(responses_df: DataFrame, stop_pages_df: DataFrame) -> DataFrame:
    """Return each run's outcome and its counts of pages read, pages rejected and records ingested."""
    was_read = _was_read()
    is_rejected = F.col("invalid_records") > 0
    return (
        responses_df.join(stop_pages_df, "run_id")
        .groupBy("run_id", "outcome")
        .agg(
            F.count_if(was_read).alias("pages_read"),
            F.count_if(was_read & is_rejected).alias("pages_rejected"),
            F.sum(F.when(was_read & ~is_rejected, F.col("records")).otherwise(0)).alias(
                "records_ingested"
            ),
        )
    )
