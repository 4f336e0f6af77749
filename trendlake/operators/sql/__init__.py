"""Expected results as SQL (DuckDB dialect) stating what the reports return, used to test them.

Each ``<name>.sql`` file is one query over the landed tables registered as views under their
names (``repo_records``, ``watched_repos``, ``model_records``, ``paper_records``, ``raw_files``, ``api_pages``). A
query that builds on others names them in a ``-- requires:`` line: the Silver definitions
(``silver_*``, which are lists of common table expressions) or other queries (which become a
common table expression under their own name). ``expected_sql`` resolves these recursively,
so every returned string runs on its own.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _requires(body: str) -> list[str]:
    for line in body.splitlines():
        if line.startswith("-- requires:"):
            return [n.strip() for n in line.split(":", 1)[1].split(",") if n.strip()]
    return []


# Files that are lists of common table expressions rather than queries.
_FRAGMENTS = {"silver_repos", "silver_models", "silver_papers", "silver_envelopes", "raw_records", "for_date_records", "all_repo_records"}


def _is_fragment(name: str) -> bool:
    return name in _FRAGMENTS


def expected_names() -> list[str]:
    """Names of the queries that have expected-result SQL."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if not _is_fragment(n))


def _collect(name: str, order: list[str]) -> None:
    for dep in _requires(_text(name)):
        if dep not in order:
            _collect(dep, order)
            order.append(dep)


def expected_sql(name: str) -> str:
    """The self-contained SQL of one query."""
    order: list[str] = []
    _collect(name, order)
    body = _text(name)
    if not order:
        return body
    ctes = []
    for dep in order:
        text = _text(dep).strip()
        ctes.append(text if _is_fragment(dep) else f"{dep} AS (\n{text}\n)")
    head = "WITH " + ",\n".join(ctes)
    # A body with its own WITH continues the list of common table expressions.
    lines = body.splitlines()
    for i, line in enumerate(lines):
        if line.startswith("--") or not line.strip():
            continue
        if line.upper().startswith("WITH "):
            lines[i] = "," + line[4:]
            return head + "\n" + "\n".join(lines)
        break
    return head + "\n" + body


def all_expected_sql() -> dict[str, str]:
    return {name: expected_sql(name) for name in expected_names()}
