"""Windows filled to the sources' targets, and a stream without gaps."""

from __future__ import annotations

import random

import numpy as np

from sluice.llm.packing import joined_runs, pack


def _placed(spark, sizes, **options):
    """Every token of the stream as its source, after checking that each place is taken once."""
    rows = spark.createDataFrame([(k, s, n) for k, (s, n) in enumerate(sizes)], "row long, source string, n_tokens int")
    stream = [None] * sum(n for _, n in sizes)
    piece = options["piece"]
    for row, start, place in pack(rows, **options).collect():
        source, n = sizes[row]
        for at in range(place, place + min(piece, n - start)):
            assert stream[at] is None
            stream[at] = source or "none"
    assert None not in stream
    return stream


def _worst(stream, window, targets):
    """The largest distance of a source's tokens from its target in any full window."""
    windows = [stream[i:i + window] for i in range(0, len(stream) - window + 1, window)]
    return max(abs(w.count(s) - t * window) for w in windows for s, t in targets.items())


def test_every_window_is_near_its_sources_shares(spark):
    rng = random.Random(5)
    sizes = [(rng.choice(["a", "a", "a", "b", "b", None]), rng.choice([1, 7, 60, 300, 2500])) for _ in range(300)]
    stream = _placed(spark, sizes, window=512, piece=16)
    shares = {s: stream.count(s) / len(stream) for s in ("a", "b", "none")}
    assert _worst(stream, 512, shares) <= 3 * 16


def test_weights_set_the_windows_until_a_source_runs_out(spark):
    sizes = [("a", 700)] * 20 + [("b", 90)] * 200 + [("c", 5000)]
    stream = _placed(spark, sizes, window=512, piece=16, weights={"a": 2, "b": 1})
    # The source not named weighs 1 too.  It runs out first, after 39 windows.
    assert _worst(stream[:512 * 38], 512, {"a": 0.5, "b": 0.25, "c": 0.25}) <= 3 * 16
    assert set(stream[-512:]) == {"b"}


def test_pieces_that_stay_together_are_joined():
    starts, places = np.array([0, 4, 8, 12]), np.array([100, 104, 300, 304])
    assert joined_runs(starts, places, 14) == [(0, 8, 100), (8, 14, 300)]
    assert joined_runs(starts[:1], places[:1], 3) == [(0, 3, 100)]
