"""Business-product onboarding survey: answer distributions and the top-N chart table.

Answers are compared exactly (case, blanks and accents make different answers).
Per-answer counts are partial aggregates; positions use a distributed numbering, so
a question with free-text answers of any cardinality never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.catalog import DEFAULT_CATALOG, Catalog
from subsight.functions.money import PERCENT, percentage
from subsight.operators.reporting import with_positions


def onboarding_answers(onboardings: DataFrame) -> DataFrame:
    """Creation time and the four answers, all rows."""
    return onboardings.select("createdAt", "role", "useCase", "firstProject", "howDidYouHear")


def _check_question(question: str, catalog: Catalog) -> None:
    if question not in catalog.onboarding_questions:
        raise ValueError(f"unknown onboarding question {question!r}; use one of {catalog.onboarding_questions}")


def answer_counts(onboardings: DataFrame, question: str = "role", catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Non-null answers to one question with their counts: answer, count."""
    _check_question(question, catalog)
    return (
        onboardings.where(F.col(question).isNotNull())
        .groupBy(F.col(question).alias("answer"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def onboarding_distribution(onboardings: DataFrame, question: str = "role",
                            catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Every answer's count and percentage of non-null answers, largest first."""
    counts = answer_counts(onboardings, question, catalog)
    ranked = with_positions(
        counts, [F.col("count").desc(), F.col("answer").asc()], extra_totals={"__total": F.sum("count")}
    )
    return ranked.select(
        F.col("position").cast("int").alias("position"),
        "answer",
        "count",
        percentage(F.col("count"), F.col("__total")).alias("percentage"),
    )


def onboarding_top_answers(onboardings: DataFrame, question: str = "role", n: int = 7,
                           catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """The ``n`` most frequent answers plus a remainder row, as the survey chart shows.

    Rows are numbered by count ascending (ties: answer descending); a real answer
    equal to the remainder label follows them, and the remainder row comes last.
    Its percentage is the sum of the other answers' rounded percentages.
    """
    dist = onboarding_distribution(onboardings, question, catalog)
    top = dist.where(F.col("position") <= n)
    rest = dist.where(F.col("position") > n).agg(
        F.count(F.lit(1)).alias("answers"),
        F.sum("count").cast("bigint").alias("count"),
        F.sum("percentage").cast(PERCENT).alias("percentage"),
    )
    remainder = rest.where(F.col("answers") > 0).select(
        F.lit(catalog.remainder_label).alias("answer"), "count", "percentage",
        F.lit(True).alias("is_remainder"), F.lit(2).alias("group"),
    )
    head = top.select(
        "answer", "count", "percentage", F.lit(False).alias("is_remainder"),
        F.when(F.col("answer") == catalog.remainder_label, 1).otherwise(0).alias("group"),
    )
    from pyspark.sql.window import Window

    # At most n + 1 rows reach this window.
    order = Window.orderBy(F.col("group").asc(), F.col("count").asc(), F.col("answer").desc())
    both = head.unionByName(remainder)
    return both.select(
        F.row_number().over(order).cast("int").alias("position"),
        "answer", "count", F.col("percentage").cast(PERCENT).alias("percentage"), "is_remainder",
    )
