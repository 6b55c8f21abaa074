"""SQL expressions for ordering and comparing rows."""

from collections.abc import Iterable


def nulls_last_sort_key(columns: Iterable[str]) -> str:
    """Build a struct that sorts by the given columns with nulls last, for selecting a row with `min`."""
    return f"struct({', '.join(f'{name} IS NULL AS _no_{name}, {name}' for name in columns)})"


def any_differs(
    old: str, new: str, fields: Iterable[str], null_safe: bool = True
) -> str:
    """Build a predicate for two structs differing in any field. If `null_safe` is False, null matches anything."""
    operator = "IS DISTINCT FROM" if null_safe else "<>"
    conditions = [f"({old}.{field} {operator} {new}.{field})" for field in fields]
    return f"({' OR '.join(conditions) or 'false'})"
