"""DuckDB statements that state what a job returns, one ``<job>.sql`` file beside the
module that implements the job. They run over views named after the landed tables."""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parent


# Jobs whose result another job's statement already states: the continuous cleaning
# must end with exactly the rows of the batch cleaning.
SAME_RESULT = {"stream_clean_sites": "clean_sites"}


def load_oracles() -> dict[str, str]:
    found = {p.stem: p.read_text() for p in sorted(PACKAGE_DIR.rglob("*.sql"))}
    found.update({job: found[other] for job, other in SAME_RESULT.items() if other in found})
    return found


def run_oracle(sql: str, tables_dir: str, names=None):
    """Run a statement in an in-process DuckDB with the landed tables as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in sorted(Path(tables_dir).glob("*.parquet")):
        if names is None or p.stem in names:
            con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con.sql(sql).to_arrow_table()
