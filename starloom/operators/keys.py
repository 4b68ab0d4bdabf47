"""Gap-free surrogate keys without a single-task global numbering.

A global ``row_number()`` with no partition puts every row in one task. Here
the new rows are range-partitioned and sorted on the natural key, and each
row's position (its range partition and its offset inside it, exactly what
``monotonically_increasing_id`` encodes) is written out with it, so the
numbering is fixed once computed. Only the per-partition
row counts, one small row per partition, reach the driver; their running sum
gives each partition's first key. Keys follow the sort order and start just
above the largest existing key, so stored keys are never renumbered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.ordering import SortKey, sort_keys
from starloom.session import materialize

_LOCAL_BITS = 33
_POSITION = "__position"


def max_key(existing: DataFrame | None, sk: str) -> int:
    """Largest stored key, 0 when there is none."""
    if existing is None:
        return 0
    value = existing.agg(F.max(sk)).first()[0]
    return int(value) if value is not None else 0


def number_rows(new: DataFrame, order: Sequence[SortKey | str], purpose: str = "keys") -> DataFrame:
    """Range-partition and sort ``new`` by ``order`` and write it once with each row's position.

    The returned DataFrame reads the written rows; pass it to ``apply_keys``.
    """
    order_cols = sort_keys(*order)
    ranged = new.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    return materialize(ranged.withColumn(_POSITION, F.monotonically_increasing_id()), purpose)


def apply_keys(numbered: DataFrame, sk: str, start_after: int = 0) -> tuple[DataFrame, int]:
    """Turn the written positions into keys ``start_after + 1 ...``; also return how many rows there are."""
    part = F.shiftright(F.col(_POSITION), _LOCAL_BITS)
    counts = numbered.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    sizes = {int(r["p"]): int(r["n"]) for r in counts}
    total = sum(sizes.values())
    if not sizes:
        return numbered.drop(_POSITION).withColumn(sk, F.lit(None).cast("bigint")), 0
    offsets: list[int] = []
    running = start_after
    for p in range(max(sizes) + 1):
        offsets.append(running)
        running += sizes.get(p, 0)
    local = F.col(_POSITION).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    keyed = numbered.withColumn(sk, (_lookup(offsets, part) + local + F.lit(1)).cast("bigint")).drop(_POSITION)
    return keyed, total


def assign_surrogate_keys(
    new: DataFrame,
    sk: str,
    order: Sequence[SortKey | str],
    start_after: int = 0,
) -> DataFrame:
    """Add ``sk`` numbered ``start_after + 1, + 2, ...`` in ``order``.

    ``order`` should identify rows uniquely; rows that tie get keys in the
    order of the written data, which is fixed once written.
    """
    keyed, _ = apply_keys(number_rows(new, order), sk, start_after)
    return keyed


def _lookup(values: list[int], index: Column) -> Column:
    arr = F.array(*[F.lit(v).cast("bigint") for v in values])
    return F.element_at(arr, (index + F.lit(1)).cast("int"))
