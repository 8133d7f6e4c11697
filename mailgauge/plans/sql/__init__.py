"""Plain SQL, in DuckDB's dialect, that states what a query must return. The tests compare the two.

Each ``<query>.sql`` reads views named after the input tables and the named steps of ``shared_steps.sql``.
"""

from importlib.resources import files

_SHARED_CTES_FILE = "shared_steps.sql"


def with_shared_ctes(select: str) -> str:
    """A complete statement from one that uses the named steps."""
    return f"{(files(__name__) / _SHARED_CTES_FILE).read_text(encoding='utf-8')}SELECT * FROM (\n{select})"


def load_sql_statements(package: str = __name__) -> dict[str, str]:
    """The ``.sql`` files of a package as complete statements, by query name."""
    scripts = [
        file
        for file in files(package).iterdir()
        if file.name.endswith(".sql") and file.name != _SHARED_CTES_FILE
    ]
    return {
        script.name.removesuffix(".sql"): with_shared_ctes(
            script.read_text(encoding="utf-8")
        )
        for script in sorted(scripts, key=lambda script: script.name)
    }
