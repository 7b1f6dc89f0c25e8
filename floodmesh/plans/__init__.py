"""Named jobs. Each takes ``(spark, root, ...)`` where ``root`` is the folder
holding the source tables, and returns a DataFrame."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """DuckDB statements stating what some jobs return, keyed by job name.

    Each file in sql/ is named for the job it describes and runs over views
    named like the source tables. They serve as independent checks of the
    Spark plans.
    """
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
