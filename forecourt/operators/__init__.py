"""Reusable DataFrame operators: dedupe, referential repair, reconciliation, previews."""

from forecourt.operators.dedupe import (
    assign_canonical_id,
    dedupe_keep_first,
    duplicate_keys,
    flag_duplicates,
    group_stats,
    repeated_hashes,
    treat_repeated,
)
from forecourt.operators.keys import (
    cascade_drop,
    drop_orphans,
    find_orphans,
    flag_exists,
    join_violations,
    keyed_lookup,
    null_orphans,
    null_safe_lookup,
    repair_interval,
    resolve_polymorphic,
)
from forecourt.operators.preview import preview
from forecourt.operators.reconcile import (
    monthly_rollup,
    reconcile_totals,
    recompute_total,
    sum_by_key,
    within_tolerance,
)

__all__ = [
    "assign_canonical_id",
    "cascade_drop",
    "dedupe_keep_first",
    "drop_orphans",
    "duplicate_keys",
    "find_orphans",
    "flag_duplicates",
    "flag_exists",
    "group_stats",
    "join_violations",
    "keyed_lookup",
    "monthly_rollup",
    "null_orphans",
    "null_safe_lookup",
    "preview",
    "reconcile_totals",
    "repair_interval",
    "recompute_total",
    "repeated_hashes",
    "resolve_polymorphic",
    "sum_by_key",
    "treat_repeated",
    "within_tolerance",
]
