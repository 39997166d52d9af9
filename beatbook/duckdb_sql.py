"""Independent DuckDB reference queries for validating job results on a small dataset.

Each job's query is in ``sql/JOB.sql`` next to its module. Queries favour readability over speed,
and read from the shared tables in ``sources/sql`` and from views named after the input tables.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sources" / "sql"

# Macros called with a column name, e.g. ``read_date(date_occ)``; ``@`` is the column placeholder.
_PARSER_MACROS = {
    "read_date": r"""CASE WHEN regexp_full_match(split_part(@, ' ', 1), '\d\d?/\d\d?/\d{4}')
        AND NOT ends_with(split_part(@, ' ', 1), '0000')
        THEN try_strptime(split_part(@, ' ', 1), '%m/%d/%Y')::DATE END""",
    "read_int": r"try_cast(regexp_extract(@, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INTEGER)",
    "read_double": r"""CASE WHEN regexp_full_match(@, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(@ AS DOUBLE)) THEN try_cast(@ AS DOUBLE) END""",
}
_PARSER_MACRO_PATTERN = re.compile(rf"\b({'|'.join(_PARSER_MACROS)})\((\w+)\)")


def get_job_sql(job: Callable) -> str | None:
    """Return the job's expanded reference query, or None if the job has no SQL equivalent."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return expand_query(_read_sql_file(path)) if path.exists() else None


def expand_query(query: str) -> str:
    """Make a query self-contained by prepending the shared tables and expanding macros.

    ``{geodesic_km}`` expands to the distance from (lat, lon) to (lat2, lon2).
    """
    statement = f"{_read_sql_file(_SHARED_SQL_DIR / 'typed_tables.sql')}\nSELECT * FROM (\n{query}\n)"
    statement = statement.replace(
        "{geodesic_km}", _read_sql_file(_SHARED_SQL_DIR / "geodesic_km.sql")
    )
    return _PARSER_MACRO_PATTERN.sub(
        lambda match: _PARSER_MACROS[match[1]].replace("@", match[2]), statement
    )


def _read_sql_file(path: Path) -> str:
    return path.read_text(encoding="utf-8").strip()
