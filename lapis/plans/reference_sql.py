"""Reference SQL (DuckDB dialect) stating what each table and report holds.

Each file in ``sql/`` defines one relation over the landed tables, which are visible as views
under their own names (``trade_bronze``, ``fx_bronze``, ...). Its first line names the relations
it uses (``-- uses: exports, fx_silver``). :func:`statement` inlines those as common table
expressions, so every statement runs on its own against the landed tables. The test suite runs
these statements with DuckDB and compares their rows with the Spark jobs.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

_SQL_PACKAGE = "lapis.plans.sql"


@cache
def _source(name: str) -> tuple[tuple[str, ...], str]:
    text = resources.files(_SQL_PACKAGE).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    first, _, body = text.partition("\n")
    if not first.startswith("-- uses:"):
        raise ValueError(f"{name}.sql must start with a '-- uses:' line")
    uses = tuple(u.strip() for u in first[len("-- uses:") :].split(",") if u.strip())
    return uses, body.strip().rstrip(";")


def available() -> list[str]:
    """Names of every relation that has reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(_SQL_PACKAGE).iterdir()
        if p.name.endswith(".sql")
    )


def _ordered_dependencies(name: str) -> list[str]:
    order: list[str] = []
    seen: set[str] = set()

    def visit(n: str, path: tuple[str, ...]) -> None:
        if n in path:
            raise ValueError(f"cyclic reference SQL: {' -> '.join(path + (n,))}")
        if n in seen:
            return
        for dep in _source(n)[0]:
            visit(dep, path + (n,))
        seen.add(n)
        order.append(n)

    visit(name, ())
    return order


def statement(name: str) -> str:
    """A single SQL statement computing relation ``name`` from the landed tables."""
    order = _ordered_dependencies(name)
    deps, target = order[:-1], order[-1]
    body = _source(target)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_source(d)[1]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
