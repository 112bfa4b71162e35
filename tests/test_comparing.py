"""Tests that assert_same_rows, which most other tests rely on, detects every kind of mismatch."""

from decimal import Decimal

import pytest

from tests.comparing import assert_same_rows

ROWS = [
    ("a", Decimal("1.00"), 0.1),
    ("a", Decimal("1.00"), 0.1),
    (None, Decimal("2.00"), None),
]


def test_ignores_row_order_and_floating_point_error():
    assert_same_rows(ROWS, [ROWS[2], ("a", Decimal("1.00"), 0.1 + 1e-15), ROWS[0]])


@pytest.mark.parametrize(
    "other",
    [
        ROWS[1:],
        [*ROWS, ROWS[2]],
        [ROWS[0], ROWS[2], ROWS[2]],
        [*ROWS[:2], ("", Decimal("2.00"), None)],
        [*ROWS[:2], (None, Decimal("2.01"), None)],
        [*ROWS[:2], (None, Decimal("2.00"), 0.0)],
        [*ROWS[1:], ("a", Decimal("1.00"), 0.10001)],
    ],
)
def test_raises_on_mismatched_rows(other):
    with pytest.raises(AssertionError):
        assert_same_rows(ROWS, other)
