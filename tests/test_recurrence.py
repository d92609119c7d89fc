"""Property-based tests for the indicator recurrences."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.operators.families import ALL_FAMILIES
from candlemill.operators.indicators import recurrence_of
from candlemill.periods import DEFAULT_PERIODS

RECURRENCE = recurrence_of(ALL_FAMILIES, DEFAULT_PERIODS)

prices = st.integers(0, 50_000).map(lambda cents: cents / 100)
hypothesis_settings = settings(max_examples=40, deadline=None, database=None)


def price_series(min_size):
    return st.lists(
        st.tuples(prices, prices, prices), min_size=min_size, max_size=70
    ).map(np.array)


def advance(batch, states=None):
    states = np.tile(RECURRENCE.fresh, (len(batch), 1)) if states is None else states
    bars = dict(zip("hlc", np.concatenate(batch).T))
    values, final_states = RECURRENCE.advance(
        bars, np.array([len(series) for series in batch]), states
    )
    return np.column_stack(list(values.values())), final_states


@hypothesis_settings
@given(price_series(DEFAULT_PERIODS.warmup), price_series(1))
def test_resuming_from_state_matches_single_pass_exactly(head, tail):
    head_values, head_state = advance([head])
    tail_values, final_state = advance([tail], head_state)
    expected_values, expected_state = advance([np.concatenate([head, tail])])
    np.testing.assert_array_equal(
        np.concatenate([head_values, tail_values]), expected_values
    )
    np.testing.assert_array_equal(final_state, expected_state)


@hypothesis_settings
@given(st.lists(price_series(1), min_size=2, max_size=8))
def test_series_in_same_batch_are_independent(batch):
    batched_values, _ = advance(batch)
    np.testing.assert_array_equal(
        batched_values, np.concatenate([advance([series])[0] for series in batch])
    )


def test_overflow_does_not_affect_other_series():
    normal_series = np.linspace(1, 2, 120).reshape(40, 3)
    overflow_series = np.tile([1e308, -1e308, 1e308], (40, 1))
    np.testing.assert_array_equal(
        advance([overflow_series, normal_series])[0][40:], advance([normal_series])[0]
    )
