"""DuckDB SQL stating what some jobs return, used to test them.

``common.sql`` defines shared views of the tables (validated rows, distinct
valid frames, chosen labeling calls, labelled frames, classes shown); each
``{job}.sql`` file continues it with the job's own query. The tables must be
registered as views under their own names and the DuckDB time zone set to
UTC.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent
_COMMON = "common"


def expected_sql(job: str) -> str:
    """Full SQL stating the result of ``job``."""
    return (_DIR / f"{_COMMON}.sql").read_text() + "\n" + (_DIR / f"{job}.sql").read_text()


def jobs_with_sql() -> list[str]:
    """Names of the jobs that have expected-result SQL."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem != _COMMON)
