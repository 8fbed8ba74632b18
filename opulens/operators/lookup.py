"""Joining rows to a table with one row per group, whatever the largest group.

An ordinary join shuffles the rows by the group's key, so a group with a third
of the rows goes to one task.  ``join_groups`` measures the table of groups
first.  A small one is broadcast and the rows stay where they are.  A large one
is repeated for every salt, and each group's rows are dealt over the salts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opulens.sources.storage import materialize

#: Tables of groups up to this size, as JSON text, are broadcast.
BROADCAST_BYTES = 32 << 20
SALTS = 32


def text_bytes(table: DataFrame) -> int:
    """The size of a table's values as JSON text."""
    return table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def join_groups(
    rows: DataFrame, groups: DataFrame, on: list[str], how: str = "inner", *, size: int | None = None, limit: int = BROADCAST_BYTES
) -> DataFrame:
    """``rows.join(groups, on, how)`` for an inner or left join, where ``groups``
    has at most one row per key.

    ``groups`` is checkpointed and measured, unless the caller knows a ``size``
    in bytes that it doesn't exceed."""
    if size is None:
        groups = materialize(groups)
        size = text_bytes(groups)
    if size <= limit:
        return rows.join(F.broadcast(groups), on=on, how=how)
    salted = rows.withColumn("__salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int"))
    repeated = groups.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(repeated, on=[*on, "__salt"], how=how).drop("__salt")
