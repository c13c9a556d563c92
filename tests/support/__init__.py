"""Test helpers: synthetic tables, naive reference implementations of the jobs, and comparison utilities."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
