"""Line-level deduplication: remove lines repeated across a site's pages, such as menus and footers.

Line frequencies are computed per host, so the same line can be boilerplate on one site and content on another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.llm.columns import WORD_CHARACTER, let
from loantide.operators.lookup import semi_join_on_keys, materialise_join_side

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 5
LINE_PADDING = " \t\r"


def find_boilerplate_lines(
    documents: DataFrame,
    host: Column | str = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Find lines that appear on more than ``ratio`` of their host's pages.

    Returns ``host``, ``line_hash``, ``pages`` and ``host_pages``. A line must also appear on at least
    ``min_pages`` pages, otherwise small sites would lose all their content. Both counts are partially
    aggregated before the shuffle, so a skewed host or line contributes only one row per task.
    """
    pages = _with_page_keys(documents, host)
    lines = pages.select(
        "host", F.explode(F.array_distinct(_line_hashes())).alias("line_hash")
    ).dropna()
    repeated = (
        lines.groupBy("host", "line_hash")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    host_totals = materialise_join_side(
        pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    )
    return repeated.join(host_totals, "host").filter(
        F.col("pages") / F.col("host_pages") > ratio
    )


def remove_boilerplate(
    documents: DataFrame,
    host: Column | str = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add ``n_lines`` (before removal) and ``n_dropped_lines``.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. A line is
    counted once per page, but every occurrence is removed. Blank lines and lines exactly at the ratio are
    kept. For pages with URLs, pass ``F.try_parse_url("url", F.lit("HOST"))`` as ``host``.

    Every row counts as a page and is returned, including duplicates, null ids and null texts (which stay
    null and have zero lines). Rows with a null or empty host are treated as one site. Texts are never
    truncated. Other columns are preserved, but the two counts overwrite columns of the same name. Empty
    input produces empty output.
    """
    pages = _with_page_keys(documents, host)
    lines = pages.select(
        "page", "host", F.posexplode(_line_hashes()).alias("at", "line_hash")
    )
    # Joining directly to the aggregate would send all occurrences of a line to one skewed task that Spark cannot split.
    boilerplate = semi_join_on_keys(
        lines,
        find_boilerplate_lines(documents, host, ratio, min_pages).select(
            "host", "line_hash"
        ),
    )
    # Join only the line numbers back, so the texts are shuffled once and without skew.
    dropped_by_page = boilerplate.groupBy("page").agg(
        F.collect_set("at").alias("dropped")
    )
    text = F.col("row.text")
    updated_columns = {
        "text": F.when(F.isnull("dropped"), text).otherwise(
            let(F.split(text, "\n"), _join_retained_lines)
        ),
        "n_lines": F.coalesce(F.array_size(F.split(text, "\n")), F.lit(0)).cast("long"),
        "n_dropped_lines": F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
    }
    columns = {name: F.col("row")[name] for name in documents.columns} | updated_columns
    return pages.join(dropped_by_page, "page", "left").select(
        *(column.alias(name) for name, column in columns.items())
    )


def _with_page_keys(documents: DataFrame, host: Column | str) -> DataFrame:
    """Return each row with its host and a join key that distinguishes pages with null or duplicate ids."""
    host = F.coalesce(host, F.lit(""))
    key = F.struct("doc_id", F.xxhash64(host, "text").alias("content"))
    return documents.select(
        key.alias("page"), host.alias("host"), F.struct("*").alias("row")
    )


def _line_hashes() -> Column:
    """Return an array of line hashes, with null for blank lines."""
    return F.transform(
        F.split("row.text", "\n"),
        lambda line: F.when(
            line.rlike(WORD_CHARACTER), F.xxhash64(F.btrim(line, F.lit(LINE_PADDING)))
        ),
    )


def _join_retained_lines(lines: Column) -> Column:
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
    )
    return F.array_join(F.transform(retained_indices, lambda index: lines[index]), "\n")
