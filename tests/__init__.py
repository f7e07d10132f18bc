"""Tests for the gridgap package."""

import pytest

pytest.register_assert_rewrite("tests.support")
