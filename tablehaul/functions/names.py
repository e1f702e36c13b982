"""Safely reference columns and tables whose names contain spaces, dots or reserved words."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote(name: str) -> str:
    """Quote ``name`` as a single Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column ``name``, treating dots and other special characters literally."""
    return col(quote(name))


def to_sql_literal(value: str | None) -> str:
    """Format ``value`` as an escaped Spark SQL string literal, or ``NULL`` for ``None``."""
    if value is None:
        return "NULL"
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def resolve_names(
    names: Iterable[str], available_names: Iterable[str], label: str
) -> list[str]:
    """Resolve ``names`` case-insensitively against ``available_names``. ``label`` describes them in the error."""
    names = list(names)
    canonical_names = {name.lower(): name for name in available_names}
    unknown_names = [name for name in names if name.lower() not in canonical_names]
    if unknown_names:
        raise ValueError(
            f"unknown {label} {unknown_names}; the columns are {list(canonical_names.values())}"
        )
    return [canonical_names[name.lower()] for name in names]
