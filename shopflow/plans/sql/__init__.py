"""Reference SQL for DuckDB that states what some jobs return.

Each ``<job>.sql`` file is a query over the input tables registered as views
under their table names (``log_lines``, ``txn_lines``, ``shoppers``,
``topic_messages``).  Files may use the shared views in ``decoded_logs.sql``,
``batched_logs.sql`` and ``usable_events.sql`` through the ``decoded``,
``batched`` and ``usable`` names; ``reference_sql`` puts those definitions in
front.  The tests run each job
and its reference SQL on the same tables and compare the rows.
"""

from importlib import resources

_SHARED = {"decoded": "decoded_logs", "batched": "batched_logs", "usable": "usable_events"}


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in _SHARED.values())


def reference_sql(name: str) -> str:
    """Standalone DuckDB SQL for job ``name``, shared views included."""
    body = _text(name).strip().rstrip(";")
    used = [name for name in _SHARED if name == "decoded" or name in body]
    ctes = [f"{name} AS ({_text(_SHARED[name]).strip().rstrip(';')})" for name in used]
    head = "WITH " + ",\n".join(ctes)
    if body[:5].upper() == "WITH ":
        return head + ",\n" + body[5:]
    return head + "\n" + body
