"""Exporting a report as one CSV file under display headers."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Both ways: outer blanks stay, quotes are doubled, and empty text is told from null.
TEXT_AS_IS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_report_csv(report: DataFrame, path: str, labels: Mapping[str, Column | str],
                      order: Sequence[Column | str]) -> None:
    """Write ``report`` as one CSV file with a header line of display names.

    ``labels`` maps display header -> column or expression (already formatted as
    text). Rows are written in ``order``; a report is a small aggregate, so one
    output file (one sorted partition) is what a reader expects.
    """
    cols = [(c if isinstance(c, Column) else F.col(c)).alias(h) for h, c in labels.items()]
    out = report.orderBy(*order).select(*cols)
    out.coalesce(1).write.mode("overwrite").options(**TEXT_AS_IS).csv(path)


def read_report_csv(report_spark, path: str) -> DataFrame:
    """The exported file read back as text columns under its display headers."""
    return report_spark.read.options(multiLine=True, nullValue="\0", **TEXT_AS_IS).csv(path)
