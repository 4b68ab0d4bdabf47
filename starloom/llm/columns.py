"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = "[\\t-\\r ]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A lambda that refers to an outer expression evaluates it again for every
    element, which makes array work quadratic; a lambda's own variable is a
    stored value.
    """
    return F.transform(F.array(value), body).getItem(0)


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space, in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def running_totals(numbers: Column, block: int = 512) -> Column:
    """Exclusive running totals of an array of longs: element k is the sum of those before it.

    Appending to an array copies it, so totals are built in blocks: the work
    per element is bounded by the block length plus the number of blocks.
    """
    zero = F.lit(0).cast("long")

    def append(totals: Column, number: Column) -> Column:
        return F.array_append(totals, F.element_at(totals, -1) + number)

    def within(xs: Column) -> Column:
        count = F.ceil(F.size(xs) / F.lit(block)).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), count - 1), lambda b: F.slice(xs, b * block + 1, F.lit(block)))

        def joined(parts: Column) -> Column:
            sums = F.transform(parts, lambda part: F.aggregate(part, zero, lambda a, x: a + x))
            return let(
                F.aggregate(sums, F.array(zero), append),
                lambda bases: F.flatten(
                    F.transform(
                        parts,
                        lambda part, b: F.slice(F.aggregate(part, F.array(bases[b]), append), F.lit(1), F.size(part)),
                    )
                ),
            )

        return let(blocks, joined)

    return let(numbers, lambda xs: F.when(F.size(xs) > 0, within(xs)).otherwise(F.array().cast("array<long>")))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
