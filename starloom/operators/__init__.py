"""Generic DataFrame operators: ordering, joins, aggregates, keys, SCD, quarantine, constraints, checks."""

from starloom.operators.aggregate import count_rows, duplicate_keys, max_per_key
from starloom.operators.checks import ERROR, WARNING, Check, ChecksFailed, raise_on_failure, run_checks
from starloom.operators.constraints import ConstraintViolation, TableRules, constraint_report, enforce_constraints
from starloom.operators.keys import apply_keys, assign_surrogate_keys, max_key, number_rows
from starloom.operators.ordering import (
    SortKey,
    asc,
    dedup_business_key,
    dedup_latest,
    desc,
    first_per_key,
    rank_by_priority,
    sort_keys,
    top_per_group,
)
from starloom.operators.quarantine import quarantine_orphans
from starloom.operators.relational import (
    attach_lineage,
    below_threshold,
    enrich_left,
    find_orphans,
    keep_matched,
    lookup_keys,
    mark_possible_matches,
    not_yet_seen,
)
from starloom.operators.scd import (
    current_rows,
    latest_per_key,
    scd2_changes,
    scd2_close,
    scd2_merge,
    scd2_open,
    scd2_versions,
    upsert_type1,
)

__all__ = [
    "ERROR",
    "WARNING",
    "Check",
    "ChecksFailed",
    "ConstraintViolation",
    "SortKey",
    "TableRules",
    "apply_keys",
    "asc",
    "assign_surrogate_keys",
    "attach_lineage",
    "below_threshold",
    "constraint_report",
    "count_rows",
    "current_rows",
    "dedup_business_key",
    "dedup_latest",
    "desc",
    "duplicate_keys",
    "enforce_constraints",
    "enrich_left",
    "find_orphans",
    "first_per_key",
    "keep_matched",
    "latest_per_key",
    "lookup_keys",
    "mark_possible_matches",
    "max_key",
    "max_per_key",
    "not_yet_seen",
    "number_rows",
    "quarantine_orphans",
    "raise_on_failure",
    "rank_by_priority",
    "run_checks",
    "scd2_changes",
    "scd2_close",
    "scd2_merge",
    "scd2_open",
    "scd2_versions",
    "sort_keys",
    "top_per_group",
    "upsert_type1",
]
