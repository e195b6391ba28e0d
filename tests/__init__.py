"""Tests for the kerbstone library."""

import pytest

pytest.register_assert_rewrite("tests.comparing")
