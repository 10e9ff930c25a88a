"""Reference SQL (DuckDB dialect) stating the result of deterministic jobs over
the same tables registered as views under their names. Each statement lives in
``rivulet/plans/sql/<job>.sql``; tests compare the Spark job with it."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries(extra_dirs: tuple[Path, ...] = ()) -> dict[str, str]:
    """Job name to SQL. Files starting with ``_`` are shared fragments, pulled
    in where a statement names them as ``{{fragment}}``. Statements in
    ``extra_dirs`` may use the same fragments."""
    fragments = {p.stem[1:]: p.read_text().strip() for p in SQL_DIR.glob("_*.sql")}
    out = {}
    paths = list(SQL_DIR.glob("[!_]*.sql"))
    for folder in extra_dirs:
        paths.extend(Path(folder).glob("[!_]*.sql"))
    for path in sorted(paths):
        text = path.read_text()
        for name, body in fragments.items():
            text = text.replace("{{" + name + "}}", body)
        out[path.stem] = text
    return out
