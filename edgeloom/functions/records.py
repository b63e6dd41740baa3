"""SQL helpers for keeping records flat during joins and rebuilding them as structs afterwards.

Spark prunes unused top-level columns at the scan regardless of intermediate operators, but does not
always prune unused struct fields. Structs are therefore built only in the final projection.
"""

from collections.abc import Sequence


def prefix_columns_sql(name: str, columns: Sequence[str]) -> list[str]:
    """Return SQL expressions that alias each column as ``<name>:<index>``."""
    return [f"`{column}` AS `{name}:{index}`" for index, column in enumerate(columns)]


def build_struct_sql(name: str, columns: Sequence[str], **join_keys: str) -> str:
    """Return SQL that builds the struct ``name`` from columns aliased by ``prefix_columns_sql``.

    ``join_keys`` maps fields to join keys with the same value, to avoid shuffling them twice.
    """
    values = [
        join_keys.get(column, f"`{name}:{index}`")
        for index, column in enumerate(columns)
    ]
    fields = [
        f"{value} AS `{column}`" for value, column in zip(values, columns, strict=True)
    ]
    return f"struct({', '.join(fields)}) AS `{name}`"
