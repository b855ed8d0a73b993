"""Reference SQL of the queries, for DuckDB over the raw tables registered as views.

Each ``sql/<query>.sql`` states what the query returns in plain SQL, independently
of the Spark plan; tests compare the two. ``{{calling_codes}}`` in a file stands for
the bundled calling-code table as a ``VALUES`` list, ``{{national_lengths}}`` for the
national number lengths per calling code, and ``{{query:<name>}}`` for the result of another query.
"""

from __future__ import annotations

import re
from importlib import resources

from subsight.functions.geo import default_prefix_table


def _calling_codes_values() -> str:
    rows = ", ".join(
        "('{}', '{}')".format(p, c.replace("'", "''")) for p, c in sorted(default_prefix_table().items())
    )
    return f"(VALUES {rows}) AS calling_codes(prefix, country)"


def _national_lengths_values() -> str:
    from subsight.functions.geo import NATIONAL_NUMBER_LENGTHS

    rows = ", ".join(f"('{c}', {lo}, {hi})" for c, (lo, hi) in sorted(NATIONAL_NUMBER_LENGTHS.items()))
    return f"(VALUES {rows}) AS national_lengths(code, shortest, longest)"


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    out: dict[str, str] = {}
    folder = resources.files("subsight.plans").joinpath("sql")
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            text = entry.read_text("utf-8")
            if "{{calling_codes}}" in text:
                text = text.replace("{{calling_codes}}", _calling_codes_values())
            if "{{national_lengths}}" in text:
                text = text.replace("{{national_lengths}}", _national_lengths_values())
            out[entry.name[: -len(".sql")]] = text

    def spelled_out(text: str) -> str:
        return re.sub(r"\{\{query:(\w+)\}\}", lambda m: f"(\n{spelled_out(out[m[1]])})", text)

    return {name: spelled_out(text) for name, text in out.items()}
