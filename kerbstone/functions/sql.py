"""Helpers for building Spark SQL expression strings.

Projections over dozens of columns are written as SQL, because the same expressions built from
``Column`` objects cost thousands of calls into the JVM.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

_PLAIN_TEXT = re.compile(r"[\w .,:&()<>/-]*", re.ASCII)


def quoted(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Format a SQL literal. Strings with special characters are hex-encoded so parser settings cannot affect them."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, int):
        return f"({value}L)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def array(expressions: Iterable[str], element_type: str) -> str:
    """Build an array expression that keeps its element type even when empty."""
    return f"CAST(array({', '.join(expressions)}) AS array<{element_type}>)"


def string_array(values: Iterable[str]) -> str:
    return array(map(literal, values), "string")


def number(name: str) -> str:
    """Cast a numeric column to double, converting NaN to null."""
    return f"nanvl(double({quoted(name)}), NULL)"


def text(name: str) -> str:
    return f"string({quoted(name)})"


def without_whole_stage_codegen(expression: str) -> str:
    """Wrap an expression in a no-op that excludes its projection from whole-stage codegen.

    With whole-stage codegen, a projection over dozens of columns exceeds the JVM's method size limit for JIT
    compilation and runs several times slower. A lambda makes Spark compile it as many small methods instead.
    """
    return f"if(exists(array(true), it -> it), {expression}, NULL)"
