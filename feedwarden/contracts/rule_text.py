"""Translate rule expressions from standard SQL to equivalent Spark SQL."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

# Matches a comment, string literal, quoted identifier, value list placeholder, number, word or any other character.
_TOKEN_PATTERN = re.compile(
    r"""--[^\n]*|/\*.*?\*/|[rR]'[^']*'|'(?:[^'\\]|\\.)*'|"[^"]*"|`[^`]*`|\{\w+\}|[\d.]+[eE][+-]\d+|[\w.]+|\s+|.""",
    re.DOTALL,
)
_REGEXP_MATCHES_PATTERN = re.compile(
    r"\bregexp_matches\(((?:[^(),]|\([^()]*\))+),\s*'([^']*)'\s*\)", re.IGNORECASE
)
_NESTING_DELTAS = {"(": 1, "case": 1, ")": -1, "end": -1}


def names_in(sql: str) -> frozenset[str]:
    """Return a rule's lowercase tokens for identifier lookup. Words inside literals and comments are not extracted."""
    return frozenset(token.strip('"`').lower() for token in _TOKEN_PATTERN.findall(sql))


def to_spark_sql(
    sql: str, spark_types: Mapping[str, str], value_lists: Mapping[str, Sequence[Any]]
) -> str:
    """Translate a rule to Spark SQL. `spark_types` maps lowercase column names to their types.

    - `"name"` becomes a column reference if the column exists; Spark would otherwise parse it as a string literal.
    - `{name}` expands to that value list. Values become string literals unless compared with a non-string column.
    - Division by zero returns null, so the row passes instead of failing the Spark job.
    - `regexp_matches(value, 'pattern')` treats the pattern as a raw string and a trailing `$` as strict end of input.
    """
    tokens = _TOKEN_PATTERN.findall(
        _REGEXP_MATCHES_PATTERN.sub(_rewrite_regexp_matches, sql)
    )
    tokens = [" " if token.startswith(("--", "/*")) else token for token in tokens]
    left_operand = ""
    for index, token in enumerate(tokens):
        name = token.strip('"`').lower()
        if token.startswith('"') and name in spark_types:
            tokens[index] = f"`{name}`"
        elif token.startswith("{") and token[1:-1] in value_lists:
            as_string = spark_types.get(left_operand, "string") == "string"
            tokens[index] = ", ".join(
                _to_sql_literal(value, as_string) for value in value_lists[token[1:-1]]
            )
        if not token.isspace() and name not in ("not", "in", "("):
            left_operand = name
    return "".join(_guard_division_by_zero(tokens))


def _rewrite_regexp_matches(call: re.Match) -> str:
    pattern = re.sub(r"(?<!\\)\$$", r"\\z", call[2])
    return f"regexp_like({call[1]}, r'{pattern}')"


def _to_sql_literal(value: Any, as_string: bool) -> str:
    if isinstance(value, (bool, int, float)) and not as_string:
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _guard_division_by_zero(tokens: list[str]) -> Iterator[str]:
    depth, open_divisor_depths = 0, []
    for index, token in enumerate(tokens):
        word = token.lower()
        is_call = (
            word.isidentifier()
            and next((t for t in tokens[index + 1 :] if not t.isspace()), "") == "("
        )
        yield "try_mod" if word == "mod" and is_call else token
        depth += _NESTING_DELTAS.get(word, 0)
        if word in ("/", "%", "div"):
            open_divisor_depths.append(depth)
            yield " nullif("
        elif open_divisor_depths[-1:] == [depth] and not (
            word.isspace() or word in "+-" or is_call
        ):
            open_divisor_depths.pop()
            yield ", 0)"
