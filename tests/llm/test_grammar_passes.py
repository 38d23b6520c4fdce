"""Tests that later Re-Pair passes scan only the segments that can still change."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pytest

from couponcast.llm import grammar
from couponcast.llm.grammar import Grammar


def test_compressing_a_rare_passage_does_not_rescan_the_full_sequence():
    rng = np.random.default_rng(0)
    passage = np.arange(100, 300)
    ids = np.concatenate(
        [
            part
            for _ in range(6)
            for part in (rng.integers(1000, 50_000, 20_000), passage)
        ]
    )
    with mock.patch.object(
        grammar, "_pair_keys", wraps=grammar._pair_keys
    ) as pair_keys_spy:
        assert Grammar.compress(ids).lengths.max() == len(passage)
    assert sum(len(call.args[0]) for call in pair_keys_spy.call_args_list) < 3 * len(
        ids
    )


@pytest.mark.parametrize("base", [0, 56_000, 2**20])
@pytest.mark.parametrize("share", [grammar.MIN_OPEN_SHARE, 1.0])
def test_skipping_inactive_segments_preserves_rules_and_symbols(
    monkeypatch, base, share
):
    rng = np.random.default_rng(base)
    ids = np.repeat(
        base + rng.zipf(1.2, 300_000) % 5000, rng.choice([1, 1, 1, 2, 3], 300_000)
    )
    monkeypatch.setattr(grammar, "MIN_OPEN_SHARE", share)
    actual = Grammar.compress(ids)
    monkeypatch.setattr(grammar, "MIN_OPEN_SHARE", 0.0)
    expected = Grammar.compress(ids)
    assert (actual.rules.tobytes(), actual.symbols.tobytes()) == (
        expected.rules.tobytes(),
        expected.symbols.tobytes(),
    )
    assert actual.decode().tolist() == ids.tolist()
