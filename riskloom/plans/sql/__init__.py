"""Reference implementations of the queries in plain DuckDB SQL.

`NAME.sql` implements the query of the same name using the shared views in `_terms.sql`. The SQL is
written to be easy to verify rather than fast, and the tests compare the Spark results against it.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent

# Columns that vary between runs and are therefore omitted from the reference SQL.
NONDETERMINISTIC_COLUMNS = {
    "daily_batch_job": ("inference_timestamp",),
    "gold_sink": ("inference_timestamp", "run_id"),
    "run_metrics_log": ("run_id",),
    "stream_alert_job": ("batch_id",),
}


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("[!_]*.sql"))


def with_shared_views(query: str) -> str:
    """Prepend the shared view definitions so that `query` can run directly on the input tables."""
    return f"{(_SQL_DIR / '_terms.sql').read_text(encoding='utf-8')}\nSELECT * FROM (\n{query}\n)"


def load_statement(name: str) -> str:
    """Load a query's reference SQL, ready to run on views named after the input tables."""
    return with_shared_views((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
