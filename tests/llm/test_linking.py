"""Connected components and the search for shared keys, against plain versions."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablefit.llm.batches import repeated
from tablefit.llm.components import connected_components
from tablefit.llm.jaccard_join import _candidates, _sketches


def test_components_of_hubs_chains_and_rings(spark):
    draw = np.random.default_rng(3)
    names = draw.permutation(2_000).tolist()
    hub = [(names[0], names[i]) for i in range(1, 900)]
    chain = [(names[i], names[i + 1]) for i in range(900, 1_000)]
    ring = [(names[i], names[1_000 + (i - 999) % 50]) for i in range(1_000, 1_050)]
    edges = [*hub, *chain[:-1], *ring, *ring, (names[1_500], names[1_500])]
    expected = {}
    for part in (names[:900], names[900:1_000], names[1_000:1_050]):
        expected |= dict.fromkeys(part, min(part))
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len(expected)
    assert {r["node"]: r["component"] for r in found} == expected


def test_no_edges_have_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


@pytest.mark.parametrize("size", [1, 2, 3, 50])
def test_repeated_rows_are_found_across_batches(size):
    keys = np.sort(np.random.default_rng(5).integers(0, 25, 40))
    batches = [pa.record_batch([keys[i : i + size], np.arange(40)[i : i + size]], ["key", "row"]) for i in range(0, 40, size)]
    batches.insert(1, batches[0].slice(0, 0))
    often = Counter(keys.tolist())
    found = [row for batch in repeated(iter(batches), "key") for row in batch.column("row").to_pylist()]
    assert found == [row for row, key in enumerate(keys.tolist()) if often[key] > 1]


def test_near_copies_are_not_paired_again_for_each_piece_they_share():
    draw = np.random.default_rng(7)
    text = draw.integers(1, 1 << 62, 300, dtype=np.uint64)
    rows = []
    for doc in range(60):
        shingles = text.copy()
        shingles[draw.integers(0, 300, 3)] = draw.integers(1, 1 << 62, 3, dtype=np.uint64)
        for band, keys, sift in _sketches(np.unique(shingles), 0.8):
            rows += [(key, doc, band, *sift, *keys[:3].tolist()) for key in keys.tolist()]
    names = ["key", "doc_id", "band", "sift0", "sift1", "sift2", "least0", "least1", "least2"]
    pairs = []
    for key in {row[0] for row in rows}:  # each key alone, as if each had a task of its own
        batch = pa.record_batch([pa.array(x, pa.int64()) for x in zip(*sorted(r for r in rows if r[0] == key), strict=True)], names)
        pairs += [pair for found in _candidates(0.8)(iter([batch])) for pair in zip(found["a"].to_pylist(), found["b"].to_pylist(), strict=True)]
    bands = len({row[2] for row in rows})
    assert len(pairs) < 6 * 60 * bands
    reached, before = {0}, 0
    while len(reached) > before:
        before = len(reached)
        reached |= {x for pair in pairs if reached & set(pair) for x in pair}
    assert reached == set(range(60))
