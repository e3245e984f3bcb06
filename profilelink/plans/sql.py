"""Reference SQL (DuckDB dialect) stored beside the jobs as ``<query>.sql`` files.

Each file states what one job returns over the tables registered as views
under their names; tests compare the Spark job with it.  Files starting with
``_`` are shared fragments (for example the N-Triples parsing steps), pulled
in by ``{{name}}`` markers; ``{{stop_words}}`` becomes the stop-word list.
"""

from __future__ import annotations

import re
from pathlib import Path

from profilelink.functions.stopwords import ENGLISH_STOP_WORDS

SQL_DIR = Path(__file__).parent


def _sql_string(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _expand(text: str, fragments: dict[str, str]) -> str:
    def sub(m: re.Match) -> str:
        key = m.group(1)
        if key == "stop_words":
            return "[" + ", ".join(_sql_string(w) for w in ENGLISH_STOP_WORDS) + "]"
        return _expand(fragments[key], fragments)

    return re.sub(r"\{\{(\w+)\}\}", sub, text)


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text for every stored reference query."""
    fragments = {p.stem[1:]: p.read_text() for p in SQL_DIR.glob("_*.sql")}
    return {p.stem: _expand(p.read_text(), fragments) for p in sorted(SQL_DIR.glob("[!_]*.sql"))}
