"""Subscription analytics on Spark.

Monthly growth and cancellation figures, active-subscriber breakdowns by provider,
plan and country, multi-currency revenue, failed-payment recovery reports,
checkout funnels and survey answer distributions, written as DataFrame
transformations over raw subscription, billing and payment tables.
"""

__version__ = "0.1.0"
