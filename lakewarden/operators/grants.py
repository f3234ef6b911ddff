"""Maintain the grant state by applying grant and revoke requests.

A grant is one permission of one principal on one resource. The state has one row per grant: its
key, whether it is ``grantable``, and the full resource as ``detail``.

The effect of a sequence of requests on a grant depends only on when the grant and its grant option
were last granted and last revoked. Requests are therefore reduced to these four maxima instead of
being replayed. The maxima can be pre-aggregated, and merging is order-independent and idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lakewarden.frames import hint_shuffle_join, prepare_for_skew_join, union_all
from lakewarden.functions.resources import (
    DIRECT_KINDS,
    IS_DIRECT,
    resource_kind,
    resource_label,
    build_resource,
    resource_targets,
)
from lakewarden.functions.sql import literal_list, evaluate_once
from lakewarden.operators.definitions import TABLE
from lakewarden.sources.sheets import cell, list_cell, tag_terms

GRANT_KEY = ["principal", "kind", "resource", "permission"]

# The resource types that permissions can be listed by, mapped to the resource kinds they include.
RESOURCE_TYPES = {
    "CATALOG": ("CATALOG",),
    "DATABASE": ("DATABASE",),
    "TABLE": DIRECT_KINDS,
    "DATA_LOCATION": ("DATA_LOCATION",),
    "LF_TAG": ("LF_TAG",),
    "LF_TAG_POLICY": ("LF_TAG_POLICY_DATABASE", "LF_TAG_POLICY_TABLE"),
    "LF_TAG_POLICY_DATABASE": ("LF_TAG_POLICY_DATABASE",),
    "LF_TAG_POLICY_TABLE": ("LF_TAG_POLICY_TABLE",),
}

# The condition under which a change sets each event column for an affected ``permission``.
_EVENT_CONDITIONS = {
    "given_at": "NOT revoke",
    "taken_at": "revoke AND array_contains(permissions, permission)",
    "option_given_at": "NOT revoke AND array_contains(permissions_with_grant, permission)",
    "option_taken_at": "revoke",
}
# The columns each state flag is derived from: initial value, last grant seq and last revoke seq.
_STATE_COLUMNS = {
    "held": ("held_before", "given_at", "taken_at"),
    "grantable": ("grantable_before", "option_given_at", "option_taken_at"),
}


def explode_permissions(records: DataFrame) -> DataFrame:
    """Return one row per record and permission. Duplicate grants may differ in ``grantable``."""
    grantable = "array_contains(permissions_with_grant, permission) AS grantable"
    exploded = _add_resource_labels(records).selectExpr(
        "*", "explode(permissions) AS permission"
    )
    return exploded.selectExpr(*GRANT_KEY, grantable, "detail")


def records_to_grants(records: DataFrame) -> DataFrame:
    """Convert permission records to a grant state, merging duplicate and overlapping records."""
    agg_exprs = (F.max(name).alias(name) for name in ("grantable", "detail"))
    return explode_permissions(records).groupBy(*GRANT_KEY).agg(*agg_exprs)


def grants_to_records(grants: DataFrame) -> DataFrame:
    """Convert a grant state to permission records, one per principal and resource."""
    return (
        grants.groupBy("principal", "kind", "resource")
        .agg(
            F.max("detail").alias("detail"),
            expr("sort_array(collect_set(permission))").alias("permissions"),
            expr("sort_array(collect_set(IF(grantable, permission, NULL)))").alias(
                "options"
            ),
        )
        .selectExpr(
            "principal",
            "detail AS resource",
            "permissions",
            "options AS permissions_with_grant",
        )
    )


def add_target_columns(grants: DataFrame) -> DataFrame:
    """Add the ``db_name``, ``table_name``, ``named_columns`` and ``filter_name`` of each grant."""
    return grants.selectExpr("*", *resource_targets("detail"))


def requests_to_changes(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert valid grant and revoke requests to permission records with ``seq`` and ``revoke``."""
    filter_key_exprs = (cell("DB"), cell("TABLE"), cell("FILTER"))
    resource = f"""CASE substring_index(script, '_', -1)
        WHEN 'tags' THEN {build_resource("lf_tag_policy", "'TABLE'", tag_terms())}
        WHEN 'filters' THEN {build_resource("data_cells_filter", *filter_key_exprs)}
        WHEN 'location' THEN {build_resource("data_location", "bound_location")}
        WHEN 'management' THEN {build_resource("lf_tag", cell("KEY"), list_cell("VALUES"))}
    END"""
    return requests.selectExpr(
        "principal",
        f"{evaluate_once(resource)} AS resource",
        f"{list_cell('PERMS')} AS permissions",
        f"{list_cell('OPTIONS')} AS permissions_with_grant",
        "seq",
        "startswith(script, 'revoke_') AS revoke",
        *extra_columns,
    )


def init_history(grants: DataFrame) -> DataFrame:
    """Initialize a history with no events from a grant state."""
    null_events = (f"CAST(NULL AS bigint) AS {event}" for event in _EVENT_CONDITIONS)
    return grants.selectExpr(
        *GRANT_KEY,
        "detail",
        "true AS held_before",
        "grantable AS grantable_before",
        *null_events,
    )


def changes_to_history(changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert changes to history rows, one per change and affected permission."""
    affected_permissions = (
        "IF(revoke, array_union(permissions, permissions_with_grant), permissions)"
    )
    return (
        _add_resource_labels(changes)
        .selectExpr("*", f"explode({affected_permissions}) AS permission")
        .selectExpr(
            *GRANT_KEY,
            "detail",
            "false AS held_before",
            "false AS grantable_before",
            *(
                f"IF({condition}, seq, NULL) AS {event}"
                for event, condition in _EVENT_CONDITIONS.items()
            ),
            *extra_columns,
        )
    )


def merge_history(history: DataFrame, *extra_keys: str) -> DataFrame:
    """Group a history by grant key and ``extra_keys``, taking the maximum of each other column."""
    keys = [*GRANT_KEY, *extra_keys]
    agg_exprs = (
        F.max(name).alias(name) for name in history.columns if name not in keys
    )
    return history.groupBy(*keys).agg(*agg_exprs)


def extend_history(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into a history. Row order and duplicate changes do not affect the result.

    A grant adds ``permissions``, with the grant option for those also in
    ``permissions_with_grant``, and never removes an option. A revoke removes ``permissions`` along
    with their grant option, and just the option for those only in ``permissions_with_grant``.
    """
    return merge_history(history.unionByName(changes_to_history(changes)))


def upsert_history(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert a small batch into a history that has one row per grant; see `merge_history`.

    Only the grants present in ``updates`` are re-aggregated. The rest are not shuffled, as long as
    ``updates`` is small enough for Spark to broadcast.
    """
    affected = history.join(updates, GRANT_KEY, "left_semi").unionByName(updates)
    return history.join(updates, GRANT_KEY, "left_anti").unionByName(
        merge_history(affected)
    )


def reconcile_history(history: DataFrame, grants: DataFrame) -> DataFrame:
    """Adjust the history so that it resolves to exactly ``grants``.

    Each difference is recorded as taking effect after all known events for its grant, so a
    replayed request cannot undo it and only a later request can.
    """
    desired = grants.selectExpr(*GRANT_KEY, "detail", "true AS held", "grantable")
    last_seq = f"greatest({', '.join(_EVENT_CONDITIONS)})"
    override_exprs = []
    for state, (initial, granted_at, revoked_at) in _STATE_COLUMNS.items():
        is_desired = f"({state} IS TRUE)"
        is_active = f"({_is_active_sql(state)} IS TRUE)"
        override_exprs += [
            f"IF({last_seq} IS NULL, {is_desired}, {initial}) AS {initial}",
            f"IF({is_desired} AND NOT {is_active}, {last_seq} + 1, {granted_at}) AS {granted_at}",
            f"IF({is_active} AND NOT {is_desired}, {last_seq}, {revoked_at}) AS {revoked_at}",
        ]
    return merge_history(union_all([history, desired])).selectExpr(
        *GRANT_KEY, "detail", *override_exprs
    )


def add_grant_state(history: DataFrame) -> DataFrame:
    """Add the ``held`` and ``grantable`` flags derived from each grant's history."""
    return history.selectExpr(
        "*", *(f"{_is_active_sql(state)} AS {state}" for state in _STATE_COLUMNS)
    )


def resolve_history(history: DataFrame) -> DataFrame:
    """Return the state and ``outcome`` of each grant that was held initially or is held now."""
    outcome = """CASE WHEN NOT held THEN 'removed' WHEN NOT held_before THEN 'added'
        WHEN grantable = grantable_before THEN 'kept'
        WHEN grantable THEN 'upgraded' ELSE 'downgraded' END"""
    return (
        add_grant_state(history)
        .filter("held_before OR held")
        .selectExpr(
            *GRANT_KEY,
            "grantable",
            "detail",
            "held_before",
            "held",
            f"{outcome} AS outcome",
        )
    )


def apply_changes(grants: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply records with a ``seq`` and a ``revoke`` flag to a grant state; see `resolve_history`."""
    return resolve_history(extend_history(init_history(grants), changes))


def apply_grants(grants: DataFrame, records: DataFrame) -> DataFrame:
    """Grant the permissions in ``records``."""
    return apply_changes(
        grants, records.selectExpr("*", "0L AS seq", "false AS revoke")
    )


def apply_revokes(grants: DataFrame, records: DataFrame) -> DataFrame:
    """Revoke the permissions in ``records``."""
    return apply_changes(grants, records.selectExpr("*", "0L AS seq", "true AS revoke"))


def get_held_grants(resolved: DataFrame) -> DataFrame:
    """Return the current grant state from a resolved history."""
    return resolved.filter("held").select(*GRANT_KEY, "grantable", "detail")


def permissions_by_resource_type(
    grants: DataFrame, resource_types: Sequence[str]
) -> DataFrame:
    """List the grants under each given resource type. Raise `ValueError` for an unknown type."""
    if unknown := set(resource_types) - set(RESOURCE_TYPES):
        raise ValueError(
            f"unknown resource types {sorted(unknown)}; use {list(RESOURCE_TYPES)}"
        )
    matching_types = ", ".join(
        f"IF(kind IN ({literal_list(kinds)}), '{name}', NULL)"
        for name, kinds in RESOURCE_TYPES.items()
        if name in resource_types
    )
    type_expr = (
        f"explode(CAST(array({matching_types}) AS array<string>)) AS resource_type"
    )
    return grants.selectExpr(type_expr, *GRANT_KEY, "grantable").filter(
        "resource_type IS NOT NULL"
    )


def permissions_for_table(grants: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the direct grants on the given tables, their columns or their filters."""
    requested_tables = prepare_for_skew_join(tables.select(*TABLE).distinct())
    direct_grants = add_target_columns(grants.filter(IS_DIRECT))
    return direct_grants.join(
        hint_shuffle_join(requested_tables), TABLE, "left_semi"
    ).select(*TABLE, *GRANT_KEY, "grantable")


def _is_active_sql(state: str) -> str:
    initial, granted_at, revoked_at = _STATE_COLUMNS[state]
    return f"IF({revoked_at} IS NULL, {initial} OR {granted_at} IS NOT NULL, ({granted_at} > {revoked_at}) IS TRUE)"


def _add_resource_labels(records: DataFrame) -> DataFrame:
    return records.withColumnRenamed("resource", "detail").selectExpr(
        "*",
        f"{resource_kind('detail')} AS kind",
        f"{resource_label('detail')} AS resource",
    )
