"""Reference implementations of the queries in DuckDB SQL, used to test the Spark results.

Each ``.sql`` file is a single ``SELECT`` that references input tables and other files by name. It may
call the macros below as ``$name(argument, ...)``. No logic is shared with the Spark code.
"""

import re
from pathlib import Path

_WHITESPACE_PATTERN = r"[\s\v\x{{85}}\pZ]"
_TRIM_TEMPLATE = (
    f"regexp_replace({{0}}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"
)
_NUMERIC_TEXT_TEMPLATE = (
    "nullif(regexp_extract(translate({0}, ',%', ''), "
    rf"'^{_WHITESPACE_PATTERN}*([+-]?[0-9]+(\.[0-9]+)?){_WHITESPACE_PATTERN}*$', 1), '')"
)
_NUMBER_TEMPLATE = f"CAST({_NUMERIC_TEXT_TEMPLATE} AS DOUBLE)"
_DATE_FORMATS = {
    r"\d\d\d\d-\d\d-\d\d": "%Y-%m-%d",
    r"\d\d-\d\d-\d\d\d\d": "%d-%m-%Y",
    r"\d\d/\d\d/\d\d\d\d": "%m/%d/%Y",
}
_DATE_PARSE_CASES = " ".join(
    rf"WHEN regexp_full_match({_TRIM_TEMPLATE}, '{pattern}( \d\d:\d\d:\d\d)?') "
    f"THEN try_strptime(left({_TRIM_TEMPLATE}, 10), '{date_format}')::DATE"
    for pattern, date_format in _DATE_FORMATS.items()
)
SQL_MACROS = {
    "trimmed": _TRIM_TEMPLATE,
    "number": _NUMBER_TEMPLATE,
    "date": f"""(CASE {_DATE_PARSE_CASES} WHEN {_NUMBER_TEMPLATE} BETWEEN 0 AND 1000000
        THEN DATE '1899-12-30' + floor({_NUMBER_TEMPLATE})::INT END)""",
    "missing": "(coalesce({0}, '') IN ('', 'NA', 'NULL'))",
    "on_list": "coalesce({0} IN (SELECT entry FROM policy_lists WHERE list_name = '{1}'), false)",
    "figure": "(SELECT max(figure) FROM policy_lists WHERE list_name = '{1}' AND entry = {0})",
    "pay": "(CASE WHEN {0} = 0 THEN {2} / {1} ELSE {2} * ({0}) / (1 - pow(1 + {0}, -{1})) END)",
    "half_even": "(round_even(round(({0}) / {1}, 9), 0) * {1})",
}


class StatementRegistry:
    """Registry of executable SQL statements by name, built from this package's files and any extra folders."""

    def __init__(self, *folders: Path):
        folders = (Path(__file__).parent / "sql", *folders)
        self._files = {
            path.stem: path for folder in folders for path in folder.glob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def __getitem__(self, name: str) -> str:
        ctes = {}
        self._gather(name, ctes)
        cte_sql = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
        )
        return re.sub(
            r"\$(\w+)\(([^()]*)\)",
            lambda match: SQL_MACROS[match[1]].format(*match[2].split(", ")),
            f"WITH {cte_sql}\nSELECT * FROM {name}",
        )

    def _gather(self, name: str, ctes: dict[str, str]) -> None:
        sql = self._files[name].read_text(encoding="utf-8")
        for dependency in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in self._files and dependency not in ctes:
                self._gather(dependency, ctes)
        ctes[name] = sql
