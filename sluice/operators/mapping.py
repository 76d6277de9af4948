"""Field mappings: which source columns a job keeps, and under which names.

A mapping is a list of ``(source_field, destination_field)`` pairs in
mapping order.  Source names are matched to the table's columns ignoring case
and outer white space; target names are used exactly.  All renames happen in
one ``select``, so a swap (``a -> b``, ``b -> a``) or a chain comes out right,
and the column list reaches the scan as a pruned read schema.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from sluice.functions.names import resolve_column
from sluice.operators.windows import qcol


class MappingError(ValueError):
    """A mapping that cannot be applied: unknown column or repeated target name."""


Pair = tuple[str, str]


def resolve_mapping(columns: Sequence[str], pairs: Iterable[Pair]) -> list[Pair]:
    """``(real source column, target name)`` for each pair, checked.

    Raises :class:`MappingError` when a source field names no column or two
    pairs share a target name.  An empty mapping means every column under its
    own name.
    """
    pairs = list(pairs)
    if not pairs:
        return [(c, c) for c in columns]
    out, seen = [], set()
    for src, dest in pairs:
        real = resolve_column(list(columns), src)
        if real is None:
            raise MappingError(f"mapping names no column {src!r}")
        if dest in seen:
            raise MappingError(f"two mapping rows share the target name {dest!r}")
        seen.add(dest)
        out.append((real, dest))
    return out


def rename_mapped(df: DataFrame, pairs: Iterable[Pair]) -> DataFrame:
    """Keep the mapped columns, in mapping order, under their target names, in one step."""
    resolved = resolve_mapping(df.columns, pairs)
    return df.select(*[qcol(src).alias(dest) for src, dest in resolved])


def project_mapped(df: DataFrame, pairs: Iterable[Pair]) -> DataFrame:
    """Keep only the mapped source columns, under their source names.

    A source mapped twice is kept once.  A field naming no column is an error.
    """
    pairs = list(pairs)
    if not pairs:
        return df
    keep: list[str] = []
    for src, _ in pairs:
        real = resolve_column(df.columns, src)
        if real is None:
            raise MappingError(f"mapping names no column {src!r}")
        if real not in keep:
            keep.append(real)
    return df.select(*[qcol(c) for c in keep])
