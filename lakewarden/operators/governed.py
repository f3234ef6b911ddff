"""Apply a principal's row-level and column-level access rules to a table.

A row is visible if any of the principal's grants applies to it. A cell is visible only if a single
grant both applies to its row and covers its column; otherwise it is null. Columns that no grant
covers are dropped. The policy becomes an ordinary filter and projection, so it is pushed down to
the scan and needs no shuffle of the data.

This produces restricted views and extracts. It does not protect against direct file access.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from lakewarden.frames import iter_control_rows
from lakewarden.functions.sql import quote
from lakewarden.operators.coverage import all_columns
from lakewarden.operators.filters import any_of, hide_dropped_columns


class AccessDeniedError(PermissionError):
    """The principal has no SELECT grant that covers any column of the table."""


class AccessRule(NamedTuple):
    """Columns that are visible on rows matching ``predicate``, or on all rows if it is None."""

    predicate: str | None
    columns: frozenset[str]


def build_access_rules(coverage: DataFrame) -> list[AccessRule]:
    """Build one access rule per predicate from a principal's column coverage of one table."""
    rules = iter_control_rows(
        coverage.groupBy("row_expression").agg(all_columns().alias("columns"))
    )
    return [
        AccessRule(rule["row_expression"], frozenset(rule["columns"])) for rule in rules
    ]


def apply_access_rules(df: DataFrame, rules: Sequence[AccessRule]) -> DataFrame:
    """Filter and mask ``df`` by the rules. Raise `AccessDeniedError` if there are none."""
    if not rules:
        raise AccessDeniedError("no SELECT grant covers any column of the table")
    row_condition = _normalize_predicates(rule.predicate for rule in rules)
    masks: dict[tuple[str, ...], str] = {}
    select_exprs = []
    for name in df.columns:
        condition = _normalize_predicates(
            rule.predicate for rule in rules if name in rule.columns
        )
        if condition == row_condition:
            select_exprs.append(quote(name))
        elif condition:
            mask = masks.setdefault(condition, f"_visible_{len(masks)}")
            select_exprs.append(f"IF({mask}, {quote(name)}, NULL) AS {quote(name)}")
    filtered_df = df if row_condition is None else df.filter(any_of(row_condition))
    flagged_df = filtered_df.withColumns(
        {mask: any_of(condition) for condition, mask in masks.items()}
    )
    return hide_dropped_columns(flagged_df.selectExpr(*select_exprs))


def _normalize_predicates(predicates: Iterable[str | None]) -> tuple[str, ...] | None:
    """Deduplicate and sort OR-ed predicates for comparison. Return None if any is unconditional."""
    distinct = set(predicates)
    return None if None in distinct else tuple(sorted(distinct))
