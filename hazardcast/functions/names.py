"""Build safe column names and SQL literals from data values."""

from __future__ import annotations

import re
from collections.abc import Iterable


def column_names(texts: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Return a sanitized, unique column name for each string.

    Anything but ASCII letters and digits becomes an underscore. Spark names are case-insensitive,
    so a name that collides with an earlier or reserved one, ignoring case, gets a numeric suffix:
    ``Unit`` and ``unit`` become ``Unit`` and ``unit_2``.
    """
    used_names = {name.lower() for name in reserved}
    names = []
    for text in texts:
        name = base_name = re.sub(r"\W", "_", text, flags=re.ASCII) or "unnamed"
        suffix = 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name.lower())
        names.append(name)
    return names


def sql_text(text: str) -> str:
    """Quote text as a SQL literal. ``{`` is escaped because Spark would expand ``${...}``."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"
