"""Check that the list of jobs in the documentation is up to date."""

import inspect
import re
from pathlib import Path

from loadcast.plans import discover_jobs, load_expected_sql
from tests.comparison import expected

ROOT = Path(__file__).parents[1]


def parse_listed_names(entry: str, heading: str) -> list[str]:
    match = re.search(rf"- {heading}: ([^.]*)\.", entry)
    return re.findall(r"\w+", match[1]) if match else []


def test_readme_lists_every_job():
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
