"""DuckDB SQL that states what a job returns, for tests over the same tables.

Each ``sql/<job>.sql`` file beside this module reads the tables as views named
after them (``posts``, ``training``, ...) and returns the job's rows with its
columns.  ``{STOP_WORDS}`` in a file stands for the English stop-word list.
"""

from __future__ import annotations

from importlib import resources

from credence.functions.text import ENGLISH_STOP_WORDS


def _stop_words_literal() -> str:
    quoted = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)
    return f"[{quoted}]"


def available() -> list[str]:
    folder = resources.files("credence.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def expected_sql(job: str) -> str:
    """The expected-result SQL of one job, ready for DuckDB."""
    text = (resources.files("credence.plans") / "sql" / f"{job}.sql").read_text()
    return text.replace("{STOP_WORDS}", _stop_words_literal())
