"""Job definitions: `(spark, source, ...)` functions that connect operators to inputs and outputs.

`source` is a directory of table exports or a `Sources`. Jobs that write output take an
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. A
`time_range` of None disables time filtering.

If a job's result can be expressed in plain SQL, a `<job name>.sql` file sits next to its module.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PLANS_DIR = Path(__file__).parent


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in this package, keyed by name."""
    module_names = (
        info.name for info in pkgutil.walk_packages(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def load_expected_sql(name: str) -> str | None:
    """Load the DuckDB query for a job's expected result with default arguments, if one exists.

    A file can declare dependencies on other files with `-- uses: a, b`; they are inlined as CTEs.
    """
    path = next(_PLANS_DIR.glob(f"*/{name}.sql"), None)
    if path is None:
        return None
    query = path.read_text(encoding="utf-8")
    if not (uses_match := re.search(r"^-- uses: (.+)$", query, re.MULTILINE)):
        return query
    ctes = ",\n".join(
        f"{dep} AS (\n{load_expected_sql(dep)})" for dep in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
