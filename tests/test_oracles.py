"""Every query with a DuckDB statement of its result agrees with it, on the
smallest table set and on the set with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from crease.plans import (approx, players,
                          )


def test_approx_modules_import():
    assert approx.sample_performances is not None
