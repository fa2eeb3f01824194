"""DuckDB queries over the input tables that reproduce selected jobs under the example settings.

Each query is a concise reference implementation of its job; the tests compare their results.
"""

from importlib.resources import files


def read_statement(job_name: str) -> str:
    return files(__name__).joinpath(f"{job_name}.sql").read_text()


def list_sql_jobs() -> list[str]:
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )
