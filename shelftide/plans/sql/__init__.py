"""Independent reference implementations of the built-in queries in DuckDB SQL.

Each file is one SELECT over the input tables. A `-- uses: a, b` line declares other files to
include as CTEs; with `a as b`, subsequent dependencies read `a` in place of `b`. `@NAME(column)`
expands to the corresponding expression in `MACROS`.
"""

import re
from functools import reduce
from importlib.resources import files

_WHITESPACE_CHARS = r"\s\pZ\x0b\x1c-\x1f\x85"
_FULL_WIDTH_CHARS = "".join(map(chr, range(0xFF01, 0xFF5F)))
_ASCII_CHARS = "".join(map(chr, range(0x21, 0x7F))).replace("'", "''")

# DuckDB only supports NFC normalization, so compatibility forms known to occur in listings are mapped explicitly.
_COMPATIBILITY_FORMS = {"ำ": "ํา", "™": "TM", "ﬁ": "fi", "㎖": "ml"}
_DECOMPOSE_SQL = reduce(
    lambda expr, form: f"replace({expr}, '{form}', '{_COMPATIBILITY_FORMS[form]}')",
    _COMPATIBILITY_FORMS,
    f"translate(coalesce(<x>, ''), '{_FULL_WIDTH_CHARS}', '{_ASCII_CHARS}')",
)
_STRIP_SQL = (
    f"regexp_replace(<x>, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"
)
_NORMALIZE_DIGITS_SQL = "translate(<x>, '๐๑๒๓๔๕๖๗๘๙', '0123456789')"
_EXTRACT_AMOUNT_SQL = (
    rf"replace(regexp_extract({_NORMALIZE_DIGITS_SQL}, '[\d.,]+'), ',', '')"
)

MACROS = {
    "CLEAN": f"trim(regexp_replace(nfc_normalize({_DECOMPOSE_SQL}), '[{_WHITESPACE_CHARS}]+', ' ', 'g'), ' ')",
    "STRIP": _STRIP_SQL,
    "HAS_TEXT": f"coalesce(regexp_matches(<x>, '[^{_WHITESPACE_CHARS}]'), false)",
    "FLAG": f"coalesce(lower({_STRIP_SQL}) IN ('true', 'yes', 'y', '1'), false)",
    "DIGITS": _NORMALIZE_DIGITS_SQL,
    "PRICE": rf"nullif(try_cast(regexp_extract({_EXTRACT_AMOUNT_SQL}, '^\d*(\.\d+)?') AS DOUBLE), 0)",
    # Fixed-point integers scaled by 10,000, so that sums and rounding ties in quotients are exact.
    "SCALED": "(<x> * 10000)::HUGEINT",
    # Sum scaled values and round half-even to cents without an intermediate double.
    "MONEY_SUM": "((sum(<x>) // 200 * 2 + round_even(sum(<x>) % 200 / 100, 0)::INT) || 'e-2')::DOUBLE",
}


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return {
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }


def render_statement(name: str) -> str:
    """Return the fully expanded, executable SQL for the named statement."""
    return expand_sql(_text(name))


def expand_sql(sql: str) -> str:
    """Prepend the dependencies of `sql` as CTEs and expand all macros."""
    ctes: dict[str, str] = {}

    def add_dependencies(statement: str) -> None:
        for line in re.findall(r"^-- uses: (.*)$", statement, re.MULTILINE):
            for name, *aliases in (entry.split(" as ") for entry in line.split(", ")):
                if name not in ctes:
                    add_dependencies(_text(name))
                    ctes[name] = _text(name)
                ctes.update(dict.fromkeys(aliases, f"SELECT * FROM {name}\n"))

    add_dependencies(sql)
    cte_sql = ",\n".join(
        f"{name} AS (\n{body})" for name, body in {**ctes, "result": sql}.items()
    )
    query = f"WITH {cte_sql}\nSELECT * FROM result"
    return re.sub(
        r"@([A-Z_]+)\(([\w.]+)\)",
        lambda match: MACROS[match[1]].replace("<x>", match[2]),
        query,
    )


def _text(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
