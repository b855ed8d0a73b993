"""Subscriber geography from phone numbers and checkout references.

A user id is read as an international number: ``+`` followed by digits. Its country
is the one whose calling-code prefix is the longest that starts the digits. The
default prefix table is the public ITU-T E.164 assignment, with area codes where a
code is shared (+1, +7, +44, ...), and ISO 3166-1 English short names cut before
the first comma. Users may pass their own table.

The lookup is a constant expression evaluated inside whole-stage codegen, with no
join and no shuffle. The prefix table is split into 100 buckets by the first two
digits of each prefix and kept as one constant array of small maps: a number picks
its bucket by array index, then probes only that bucket's few prefixes for each
candidate length. A row therefore costs a handful of short comparisons however
large the table, and the constant is bounded by the numbering plan, not the data.
"""

from __future__ import annotations

import csv
from functools import lru_cache
from importlib import resources
from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.catalog import DEFAULT_CATALOG, Catalog


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


@lru_cache(maxsize=1)
def default_prefix_table() -> dict[str, str]:
    """Calling-code prefix -> country name, from the bundled E.164 table."""
    text = resources.files("subsight.functions").joinpath("data/calling_codes.csv").read_text("utf-8")
    rows = csv.DictReader(text.splitlines())
    return {r["prefix"]: r["country"] for r in rows}


def _bucketed(table: Mapping[str, str]) -> tuple[list[dict[str, str]], dict[str, str]]:
    """Prefixes by their first two digits; one-digit prefixes go to each bucket they start."""
    buckets: list[dict[str, str]] = [dict() for _ in range(100)]
    single: dict[str, str] = {}
    for prefix, country in table.items():
        if len(prefix) >= 2:
            buckets[int(prefix[:2])][prefix] = country
        else:
            single[prefix] = country
            for d in range(10):
                buckets[int(prefix + str(d))][prefix] = country
    return buckets, single


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _map_sql(d: Mapping[str, str]) -> str:
    if not d:
        return "cast(map() as map<string,string>)"
    return "map(" + ", ".join(f"{_quote(k)}, {_quote(d[k])}" for k in sorted(d)) + ")"


@lru_cache(maxsize=16)
def _lookup_sql(items: tuple[tuple[str, str], ...]) -> tuple[str, str]:
    """SQL text of the bucket array and of the one-digit map for a prefix table."""
    buckets, single = _bucketed(dict(items))
    return "array(" + ", ".join(_map_sql(b) for b in buckets) + ")", _map_sql(single)


def _map(d: Mapping[str, str]) -> Column:
    return F.expr(_map_sql(d))


def _probe(digits: Column, bucket: Column, single: Column, longest: int) -> Column:
    probes = [F.try_element_at(bucket, F.substring(digits, 1, n)) for n in range(longest, 1, -1)]
    probes.append(F.try_element_at(single, F.substring(digits, 1, 1)))
    return F.when(F.length(digits) >= 2, F.coalesce(*probes)).when(
        F.length(digits) == 1, F.try_element_at(single, digits)
    )


def _parts(table: Mapping[str, str]) -> tuple[Column, Column, int]:
    if not table or any(not k.isdigit() for k in table):
        raise ValueError("prefix tables map non-empty digit strings to values")
    buckets_sql, single_sql = _lookup_sql(tuple(sorted(table.items())))
    return F.expr(buckets_sql), F.expr(single_sql), max(len(k) for k in table)


def _bucket_of(buckets: Column, digits: Column) -> Column:
    return F.element_at(buckets, F.substring(digits, 1, 2).cast("int") + 1)


def prefix_lookup(digits: Column, table: Mapping[str, str], missing: str | None) -> Column:
    """Value of the longest prefix of ``table`` that starts ``digits`` (digits only), else ``missing``.

    The constants are written once as SQL text and parsed by Spark in one call.
    """
    buckets, single, longest = _parts(table)
    found = _probe(digits, _bucket_of(buckets, digits), single, longest)
    return F.coalesce(found, F.lit(missing)) if missing is not None else found


def with_prefix_lookup(df: DataFrame, digits: Column, table: Mapping[str, str], out: str,
                       missing: str | None) -> DataFrame:
    """``prefix_lookup`` as a column of ``df``, with the bucket computed once per row.

    The bucket is its own projected column, so the probes share it instead of each
    repeating the constant array.
    """
    buckets, single, longest = _parts(table)
    tmp_d, tmp_b = f"__{out}_digits", f"__{out}_bucket"
    staged = df.withColumn(tmp_d, digits).withColumn(tmp_b, _bucket_of(buckets, F.col(tmp_d)))
    found = _probe(F.col(tmp_d), F.col(tmp_b), single, longest)
    value = F.coalesce(found, F.lit(missing)) if missing is not None else found
    return staged.withColumn(out, value).drop(tmp_d, tmp_b)


def number_country(number: Column | str, prefix_table: Mapping[str, str] | None = None,
                   catalog: Catalog = DEFAULT_CATALOG) -> Column:
    """Country of an international number text such as ``+5491122334455``.

    Anything but ``+`` followed by digits, or digits no prefix starts, gives the
    invalid label. Number length is not checked.
    """
    table = dict(prefix_table if prefix_table is not None else default_prefix_table())
    n = _c(number)
    digits = F.substring(n, F.lit(2), F.length(n))
    return F.when(n.rlike(r"^\+[0-9]+\z"), prefix_lookup(digits, table, catalog.invalid_country)).otherwise(
        F.lit(catalog.invalid_country)
    )


def phone_country(user_id: Column | str, prefix_table: Mapping[str, str] | None = None,
                  catalog: Catalog = DEFAULT_CATALOG) -> Column:
    """Country of ``'+' || user_id`` as written (a null id is an invalid number)."""
    return number_country(F.concat(F.lit("+"), F.coalesce(_c(user_id), F.lit(""))), prefix_table, catalog)


def subscriber_country(source: Column | str, user_id: Column | str,
                       prefix_table: Mapping[str, str] | None = None,
                       catalog: Catalog = DEFAULT_CATALOG) -> Column:
    """Messenger users get the messenger label; others the country of their number."""
    return F.when(_c(source) == catalog.messenger_source, F.lit(catalog.messenger_country)).otherwise(
        phone_country(user_id, prefix_table, catalog)
    )


def checkout_country(reference: Column | str, prefix_table: Mapping[str, str] | None = None,
                     catalog: Catalog = DEFAULT_CATALOG) -> Column:
    """Country of a checkout session from its client reference's first letter.

    ``u`` business product, ``t`` messenger, ``w`` web with the phone number after
    the letter; anything else (other letters, empty, null) is unknown.
    """
    r = _c(reference)
    first = F.substring(r, 1, 1)
    rest = F.substring(r, F.lit(2), F.length(r))
    return (
        F.when(first == "u", F.lit(catalog.business_country))
        .when(first == "t", F.lit(catalog.messenger_country))
        .when(first == "w", number_country(F.concat(F.lit("+"), rest), prefix_table, catalog))
    )


def with_number_country(df: DataFrame, number: Column, out: str, prefix_table: Mapping[str, str] | None = None,
                        catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Adds ``out``: the country of an international number text (see ``number_country``)."""
    table = dict(prefix_table if prefix_table is not None else default_prefix_table())
    digits = F.when(number.rlike(r"^\+[0-9]+\z"), F.substring(number, F.lit(2), F.length(number)))
    looked = with_prefix_lookup(df, digits, table, out, None)
    return looked.withColumn(out, F.coalesce(F.col(out), F.lit(catalog.invalid_country)))


def with_phone_country(df: DataFrame, user_id: Column | str, out: str = "country",
                       prefix_table: Mapping[str, str] | None = None, catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Adds ``out``: the country of ``'+' || user_id`` as written (a null id is invalid)."""
    number = F.concat(F.lit("+"), F.coalesce(_c(user_id), F.lit("")))
    return with_number_country(df, number, out, prefix_table, catalog)


def with_subscriber_country(df: DataFrame, source: Column | str = "source", user_id: Column | str = "user_id",
                            out: str = "country", prefix_table: Mapping[str, str] | None = None,
                            catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Adds ``out``: the messenger label for messenger users, else the country of their number."""
    tmp = f"__{out}_phone"
    looked = with_phone_country(df, user_id, tmp, prefix_table, catalog)
    label = F.when(_c(source) == catalog.messenger_source, F.lit(catalog.messenger_country)).otherwise(F.col(tmp))
    return looked.withColumn(out, label).drop(tmp)


def with_checkout_country(df: DataFrame, reference: Column | str, out: str = "country",
                          prefix_table: Mapping[str, str] | None = None,
                          catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Adds ``out``: the country of a checkout session from its client reference (see ``checkout_country``)."""
    r = _c(reference)
    first = F.substring(r, 1, 1)
    tmp = f"__{out}_phone"
    looked = with_number_country(df, F.concat(F.lit("+"), F.substring(r, F.lit(2), F.length(r))), tmp, prefix_table, catalog)
    label = (
        F.when(first == "u", F.lit(catalog.business_country))
        .when(first == "t", F.lit(catalog.messenger_country))
        .when(first == "w", F.col(tmp))
    )
    return looked.withColumn(out, label).drop(tmp)


# National significant number lengths (digits after the calling code) by calling
# code, from the public national numbering plans: (shortest, longest).
NATIONAL_NUMBER_LENGTHS: dict[str, tuple[int, int]] = {
    "1": (10, 10), "7": (10, 10), "20": (8, 10), "27": (9, 9), "30": (10, 10), "31": (9, 9), "32": (8, 9),
    "33": (9, 9), "34": (9, 9), "36": (8, 9), "39": (6, 11), "40": (9, 9), "41": (9, 9), "43": (4, 13),
    "44": (9, 10), "45": (8, 8), "46": (7, 10), "47": (8, 8), "48": (9, 9), "49": (5, 15), "51": (8, 9),
    "52": (10, 10), "53": (6, 8), "54": (10, 11), "55": (10, 11), "56": (9, 9), "57": (8, 10), "58": (10, 10),
    "60": (8, 10), "61": (9, 9), "62": (8, 12), "63": (8, 10), "64": (8, 10), "65": (8, 8), "66": (8, 9),
    "81": (9, 10), "82": (8, 10), "84": (9, 10), "86": (10, 11), "90": (10, 10), "91": (10, 10),
    "351": (9, 9), "353": (7, 9), "502": (8, 8), "503": (8, 8), "504": (8, 8), "505": (8, 8), "506": (8, 8),
    "507": (7, 8), "591": (8, 8), "593": (8, 9), "595": (9, 9), "598": (8, 8),
}

# E.164 caps a full international number at 15 digits.
E164_MAX_DIGITS = 15
# The shortest national number assumed where a code has no rule.
SHORTEST_NATIONAL = 4


def calling_codes(prefix_table: Mapping[str, str] | None = None) -> dict[str, str]:
    """The country calling codes of a prefix table: prefixes no shorter prefix extends."""
    table = dict(prefix_table if prefix_table is not None else default_prefix_table())
    return {p: p for p in table if not any(p != q and p.startswith(q) for q in table)}


def with_number_validity(df: DataFrame, number: Column, prefix_table: Mapping[str, str] | None = None,
                         lengths: Mapping[str, tuple[int, int]] | None = None,
                         catalog: Catalog = DEFAULT_CATALOG) -> DataFrame:
    """Adds country, calling_code, national_length and valid for an international number text.

    A number is valid when it is ``+`` and digits, a calling code starts it, and the
    digits after the code have a length allowed for that code, or at least
    ``SHORTEST_NATIONAL`` if none is known; no number has more than 15 digits. An invalid
    number gets the label of invalid numbers instead of a country.
    """
    spec = dict(lengths if lengths is not None else NATIONAL_NUMBER_LENGTHS)
    out = with_number_country(df, number, "country", prefix_table, catalog)
    digits = F.when(number.rlike(r"^\+[0-9]+\z"), F.substring(number, F.lit(2), F.length(number)))
    out = with_prefix_lookup(out, digits, calling_codes(prefix_table), "calling_code", None)
    code = F.col("calling_code")
    digits = F.length(number) - 1
    national = (digits - F.length(code)).cast("int")
    low = F.try_element_at(F.create_map(*[x for k, (a, _) in spec.items() for x in (F.lit(k), F.lit(a))]), code)
    high = F.try_element_at(F.create_map(*[x for k, (_, b) in spec.items() for x in (F.lit(k), F.lit(b))]), code)
    shortest, longest = F.coalesce(low, F.lit(SHORTEST_NATIONAL)), F.coalesce(high, F.lit(E164_MAX_DIGITS))
    valid = F.coalesce(national.between(shortest, longest) & (digits <= E164_MAX_DIGITS), F.lit(False))
    return out.withColumns({"national_length": F.when(code.isNotNull(), national), "valid": valid}).withColumn(
        "country", F.when(F.col("valid"), F.col("country")).otherwise(F.lit(catalog.invalid_country))
    )
