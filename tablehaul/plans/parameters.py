"""Resolve script parameters and substitute them into ``$[?name]`` placeholders."""

import re
from collections.abc import Mapping

from tablehaul.functions.times import DatetimeLike
from tablehaul.plans.sql_text import strip_comments

Parameters = str | Mapping[str, object]

# Defaults for a script run without a date window or batch ID: the full history and no batch.
DEFAULT_PARAMETERS = {
    "from_date": "1776-07-04",
    "to_date": "9999-12-31",
    "batch_id": "-1",
}

PLACEHOLDER_PATTERN = re.compile(r"\$\[\?([^\]]*)\]")
FRACTIONAL_ISO_TIME_PATTERN = re.compile(r"(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d)\.\d{1,6}")


def parse_parameters(text: str) -> dict[str, str]:
    """Parse ``"name-value, name-value"``. Each item is split on its first hyphen, so values may contain hyphens."""
    items = [item.partition("-") for item in text.split(",")] if text.strip() else []
    if malformed := [
        "".join(item).strip() for item in items if not (item[0].strip() and item[1])
    ]:
        raise ValueError(
            f"parameters must be written as name-value, unlike {malformed}"
        )
    return {name.strip(): value.strip() for name, _, value in items}


def resolve_parameters(
    params: Parameters | None = None,
    from_date: DatetimeLike | None = None,
    to_date: DatetimeLike | None = None,
    batch_id: int | str | None = None,
    whole_seconds: bool = False,
) -> dict[str, str]:
    """Return all parameter values available to a script.

    An argument that is neither empty nor 0 overrides the same name in ``params``, which overrides the default.
    ``batch_no`` is an alias for ``batch_id``. With ``whole_seconds``, a ``from_date`` in the fractional
    ISO format sent by schedulers is truncated to seconds; other formats are left unchanged.
    """
    provided = parse_parameters(params) if isinstance(params, str) else params or {}
    values = {
        name: str(value)
        for name, value in provided.items()
        if value is not None or name not in DEFAULT_PARAMETERS
    }
    for name, override in zip(DEFAULT_PARAMETERS, (from_date, to_date, batch_id)):
        values[name] = (
            str(override) if override else values.get(name, DEFAULT_PARAMETERS[name])
        )
    if whole_seconds and (
        timestamp_match := FRACTIONAL_ISO_TIME_PATTERN.fullmatch(values["from_date"])
    ):
        values["from_date"] = " ".join(timestamp_match.groups())
    return values | {"batch_no": values["batch_id"]}


def substitute_placeholders(sql: str, values: Mapping[str, str]) -> str:
    """Substitute values into ``sql`` verbatim, so they can be literals, identifiers or entire predicates.

    Values are substituted in order, so a value may contain the placeholder of a later one. Unused values
    are ignored; an unresolved placeholder outside a comment raises ``ValueError``.
    """
    for name, value in values.items():
        sql = sql.replace(f"$[?{name}]", value)
    if unresolved := sorted(set(PLACEHOLDER_PATTERN.findall(strip_comments(sql)))):
        raise ValueError(f"there is no value for the placeholders {unresolved}")
    return sql
