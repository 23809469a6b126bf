"""Helpers that build test inputs and compare results."""

import pytest

pytest.register_assert_rewrite("tests.support.comparing")
