"""Column name normalisation shared by workbook, CSV and Parquet sources."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Mapping

# (source header, target column name) pairs.
Aliases = Iterable[tuple[str | None, str | None]]


def column_names(
    headers: Mapping[int, str | None],
    aliases: Aliases = (),
    reserved: Iterable[str] = (),
    ignore_case: bool = False,
) -> dict[int, str]:
    """Return a unique column name for each header, keyed by 1-based position.

    Spaces become underscores, and a missing header becomes ``Unnamed:_`` followed by its 0-based position.
    The first matching non-null alias is applied; aliases are not chained. Then, from left to right, a duplicate
    or ``reserved`` name gets the first available suffix (``.1``, ``.2`` and so on). Spark resolves column
    names case-insensitively, so set ``ignore_case`` when naming the columns of a single table.
    """
    renames: dict[str, str] = {}
    for header, name in aliases:
        if header is not None and name is not None:
            renames.setdefault(header.replace(" ", "_"), name)
    name_key = str.casefold if ignore_case else str
    names = {}
    used_names = set(map(name_key, reserved))
    for position, header in sorted(headers.items()):
        normalised = (header or f"Unnamed: {position - 1}").replace(" ", "_")
        base_name = renames.get(normalised, normalised)
        candidates = itertools.chain(
            [base_name], (f"{base_name}.{suffix}" for suffix in itertools.count(1))
        )
        names[position] = next(
            name for name in candidates if name_key(name) not in used_names
        )
        used_names.add(name_key(names[position]))
    return names
