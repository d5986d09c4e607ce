"""Fixtures for the corpus operators."""

import pytest

from docktide.session import materialize


@pytest.fixture
def recorded_plans(monkeypatch):
    """Return a function that captures the physical plans of a query and of each DataFrame its module materializes."""

    def capture_plans(module, query) -> str:
        dfs = []
        monkeypatch.setattr(
            module, "materialize", lambda df: dfs.append(df) or materialize(df)
        )
        dfs.append(query())
        return "\n".join(
            df._jdf.queryExecution().executedPlan().toString() for df in dfs
        )

    return capture_plans
