"""Reference SQL (DuckDB dialect) stating what some jobs return, over views named
after the tables of a data root. Tests run it against the same tables and compare.

Each statement is its own ``.sql`` file in ``connlens/plans/sql``, named after the job.
``{dated_archive}`` stands for the archive with its parsed wire time and UTC date,
``{folder_files}`` for the listing split into table folders, and ``{committed_files}``
for the data files that sink manifests commit; any other name in braces stands for the
statement of that job.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def _text(name: str) -> str:
    lines = (_DIR / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("--")).strip()


def statement(name: str) -> str:
    """The reference SQL of job ``name``, ready to run."""
    text = _text(name)
    while found := re.search(r"\{([a-z_]+)\}", text):
        part = found[1]
        text = text.replace(found[0], _text(part if (_DIR / f"{part}.sql").exists() else f"_{part}"))
    return text


def statements() -> dict[str, str]:
    """Every reference statement, by job name."""
    return {p.stem: statement(p.stem) for p in sorted(_DIR.glob("*.sql")) if not p.stem.startswith("_")}
