"""Tests for the salesmart library."""

import pytest

pytest.register_assert_rewrite("tests.support")
