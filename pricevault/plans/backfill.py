"""Backfills: rebuild the type 2 history in one job from the CSV archive or from listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.functions.calendar import midnight_utc
from pricevault.functions.prices import valid_price_filter
from pricevault.operators.quotes import quote_columns
from pricevault.operators.scd2 import versions_from_quotes
from pricevault.sources.archive import parse_archive_lines


def archive_backfill(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The history rebuilt from archive lines alone; returns ``(history, rejected_lines)``.

    Each file's snapshot time is midnight UTC of the date in its path. Only valid
    prices count. Per id and snapshot time the last row by (last_updated null
    first, file, line number) stands for that time; versions then form as in the quote backfill.
    """
    rows, rejects = parse_archive_lines(lines)
    valid = rows.filter(valid_price_filter("current_price"))
    order = F.struct(
        F.col("last_updated").isNotNull().alias("has_time"), "last_updated", "archive_file", "line_no"
    )
    per_day = valid.groupBy("id", "snapshot_date").agg(
        F.max_by(F.struct(*quote_columns()), order).alias("q")
    )
    quotes = per_day.select("q.*", midnight_utc("snapshot_date").alias("effective_date"))
    return versions_from_quotes(quotes), rejects
