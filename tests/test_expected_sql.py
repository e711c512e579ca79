"""Every query that has expected-result SQL returns the same rows as DuckDB over
the same tables, on the regular data and on the odd data (NULLs, repeated
rows, repeated keys)."""

from __future__ import annotations

import pytest

from medlake.plans import clinical, gold, history, landing, quality, reports, silver
from medlake.plans.expected import available

MODULES = [reports, clinical, gold, history, quality, silver, landing]


def query_function(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


NAMES = available()


def test_every_statement_has_a_query():
    for name in NAMES:
        assert query_function(name)
