"""Split staged rows into those with a parent and a quarantine of orphans."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.casts import batch_time, to_text
from starloom.operators.relational import attach_lineage, find_orphans, keep_matched, not_yet_seen


def quarantine_orphans(
    staged: DataFrame,
    parent: DataFrame,
    on: str,
    id_col: str,
    text_cols: Sequence[str],
    reason: str,
    batch_ts: dt.datetime | str,
    lineage: DataFrame,
    already_rejected: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return ``(valid, rejects)``.

    ``valid`` holds staged rows whose ``on`` value has a parent. ``rejects``
    holds the others (a NULL ``on`` is an orphan) as text, with ``reason``,
    the load time as ``reject_ts`` and the ``source_file`` of ``lineage``
    (one row per ``id_col``). Ids already in ``already_rejected`` are skipped,
    so re-running a load appends nothing twice.
    """
    parent_keys = parent.select(F.col(on).alias("__parent")).where(F.col("__parent").isNotNull()).distinct()
    valid = keep_matched(staged, parent_keys, {on: "__parent"})
    orphans = find_orphans(staged, parent_keys, {on: "__parent"})
    if already_rejected is not None:
        orphans = not_yet_seen(orphans, already_rejected.select(id_col).where(F.col(id_col).isNotNull()), [id_col])
    with_file = attach_lineage(orphans.drop("source_file"), lineage, id_col, ["source_file"])
    rejects = with_file.select(
        *[to_text(c).alias(c) for c in text_cols],
        F.lit(reason).alias("reject_reason"),
        batch_time(batch_ts).alias("reject_ts"),
        F.col("source_file"),
    )
    return valid, rejects
