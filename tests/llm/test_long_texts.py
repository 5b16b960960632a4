"""Tests that each operator's peak memory on a very long text stays within its documented limit."""

from __future__ import annotations

import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from ranksieve.llm import (
    decontamination,
    language_id,
    lexical_index,
    periodic_runs,
    repetition,
)
from ranksieve.llm.quality_features import text_features
from ranksieve.llm.simhash import SimHashConfig
from tests.llm.samples import to_sliced_array, generate_prose

PROSE = generate_prose(1, 350_000)
LOOP = "buy it now " * 30_000


def find_leaks(texts: pa.Array) -> dict:
    items = pa.table({"item_id": [1], "text": [PROSE[:300]]})
    return decontamination._BenchmarkIndex(
        items, decontamination.MatchConfig()
    ).describe(texts)


measure_repetition = partial(
    repetition._compute_metrics, limits=repetition.RepetitionLimits()
)
find_runs = partial(periodic_runs._analyze_runs, rule=periodic_runs.RunThresholds())

# Each case is (kernel, input text, peak memory limit in bytes per input character).
MEMORY_LIMIT_CASES = {
    "leaks": (find_leaks, PROSE, 60),
    "quality": (text_features, PROSE, 40),
    "language": (
        partial(language_id._compute_margins, classifiers=np.ones((1, 65_537))),
        PROSE,
        40,
    ),
    "repetition": (measure_repetition, PROSE, 35),
    "repetition in a loop": (measure_repetition, LOOP, 250),
    "runs": (find_runs, PROSE, 300 / 6),
    "runs in a loop": (find_runs, LOOP, 300 * 3 / 11),
    "index": (
        lambda texts: list(lexical_index._build_shard(0, pa.array([1]), texts, int)),
        PROSE,
        25,
    ),
    "fingerprint": (
        lambda texts: SimHashConfig().fingerprint(texts.buffers()[2]),
        PROSE,
        4,
    ),
}


@pytest.mark.parametrize(
    ("kernel", "text", "bound"), MEMORY_LIMIT_CASES.values(), ids=MEMORY_LIMIT_CASES
)
def test_peak_memory_per_character_is_within_limit(kernel, text, bound):
    texts = to_sliced_array([text])
    tracemalloc.start()
    try:
        kernel(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    n_chars = len(text)
    assert peak_bytes / n_chars < bound
