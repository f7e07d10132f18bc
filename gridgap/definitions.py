"""Reference SQL definitions of the datasets, in DuckDB's dialect.

Each package keeps its definitions in a ``sql`` directory. They favour clarity over scalability, and the
tests compare their results with those of the Spark jobs. A file declares dependencies on other definitions
with a line of the form ``-- uses: first, second``. To run a definition on inputs other than the raw tables,
inline it with ``${name}``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_defined_datasets() -> list[str]:
    """Return the sorted names of all datasets that have a SQL definition."""
    return sorted(_SQL_FILES)


def build_dataset_sql(name: str) -> str:
    """Build a self-contained query for the dataset ``name`` over the raw tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_render_sql_template(cte_name)})"
        for cte_name in _resolve_build_order(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _render_sql_template(name: str) -> str:
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: build_dataset_sql(match[1]),
        _SQL_FILES[name].read_text("utf-8"),
    )


def _resolve_build_order(name: str) -> list[str]:
    lines = re.findall(
        r"^-- uses: (.+)$", _SQL_FILES[name].read_text("utf-8"), re.MULTILINE
    )
    dependencies = [
        dep
        for line in lines
        for direct_dep in line.split(", ")
        for dep in _resolve_build_order(direct_dep)
    ]
    return list(dict.fromkeys([*dependencies, name]))
