"""Labelling expressions: plan from amount, wallet category, recovery outcome."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from subsight.catalog import DEFAULT_CATALOG, Catalog
from subsight.functions.money import MONEY


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def literal_map(pairs, key_type=None) -> Column:
    """A constant map built from (key, value) pairs; Catalyst folds it to one literal."""
    keys = [F.lit(k) if key_type is None else F.lit(k).cast(key_type) for k, _ in pairs]
    values = [F.lit(v) for _, v in pairs]
    return F.map_from_arrays(F.array(*keys), F.array(*values))


def plan_from_amount(amount_cents: Column | str, catalog: Catalog = DEFAULT_CATALOG) -> Column:
    """Plan label whose price equals the amount exactly, whatever the currency; else top-up."""
    prices = literal_map([(price, label) for label, price in catalog.plan_prices], MONEY)
    return F.coalesce(F.try_element_at(prices, _c(amount_cents).cast(MONEY)), F.lit(catalog.topup_label))


def wallet_category(description: Column | str, catalog: Catalog = DEFAULT_CATALOG) -> Column:
    """Payment category of a wallet description; unmatched text passes through."""
    d = _c(description)
    expr = F.when(d.startswith(catalog.wallet_subscription_prefix), F.lit(catalog.wallet_subscription_category))
    for desc, product in catalog.wallet_one_off_products:
        expr = expr.when(d == desc, F.lit(product))
    return expr.otherwise(d)


def one_off_product(description: Column | str, catalog: Catalog = DEFAULT_CATALOG) -> Column:
    """Product name of a one-off wallet payment; null for other descriptions."""
    return F.try_element_at(literal_map(catalog.wallet_one_off_products), _c(description))


def recovery_status(retries_exhausted: Column | str = "retries_exhausted",
                    recovered_amount: Column | str = "recovered_amount") -> Column:
    """Outcome of a failed payment: still in retry, not recovered, or recovered.

    A payment whose retries are not exhausted (false or unknown) stays in recovery even
    when money already came back.
    """
    exhausted = F.coalesce(_c(retries_exhausted), F.lit(False))
    amount = _c(recovered_amount)
    return (
        F.when(~exhausted, F.lit("In recovery"))
        .when(amount.isNull() | (amount == 0), F.lit("Not recovered"))
        .otherwise(F.lit("Recovered"))
    )
