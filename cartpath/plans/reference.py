"""Reference SQL for DuckDB that states what several jobs return.

Each ``<name>.sql`` file beside this module holds one query body; the
shared definitions (typed events, rule versions, paths, alerts) live in
``parsed_messages.sql``.  The SQL reads views named after the topics
(``event_messages``, ``config_messages``, ``alert_messages``) and is used to
test the Spark jobs against an independent statement of the rules.
"""

from __future__ import annotations

from importlib import resources

SHARED = "parsed_messages"


def _read(name: str) -> str:
    return resources.files("cartpath.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("cartpath.plans").joinpath("sql")
    return sorted(
        p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name[:-4] != SHARED
    )


def with_shared(body: str) -> str:
    """A query body preceded by the shared definitions it may refer to."""
    return "WITH " + _read(SHARED).strip() + "\n" + body.strip() + "\n"


def reference_sql(name: str) -> str:
    """Full DuckDB SQL for the named job: shared definitions, then its body."""
    return with_shared(_read(name))
