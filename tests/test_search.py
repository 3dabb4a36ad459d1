"""Tests for the per-task nearest-stop search kernel against a brute-force search."""

import math
import random
from collections import namedtuple

import pyarrow as pa
import pytest

from stopreach.kernels import search
from stopreach.kernels.search import N_STOPS, STOP_ID, SearchSpec, search_blocks
from tests.support.brute_force import metres

Spot = namedtuple("Spot", "block longitude latitude code stop_id n_stops")


def _generate_block(
    rng: random.Random, block_id: int, n_stops: int, n_origins: int
) -> list[Spot]:
    """Generate stops, then origins, clustered at varying scales on the antimeridian and skewed towards one code."""

    def make_row(stop_id: int | None) -> Spot:
        scale = 10 ** rng.uniform(-4, -1)
        position = (rng.gauss(0, scale) % 360 - 180, rng.gauss(60, scale))
        return Spot(
            block_id,
            *position,
            rng.choice("aaaaaaab"),
            stop_id,
            stop_id and rng.randint(1, 3),
        )

    return [
        make_row(stop_id) for stop_id in [*range(1, n_stops + 1), *[None] * n_origins]
    ]


@pytest.mark.parametrize("batch_rows", [7, 10_000])
@pytest.mark.parametrize(
    "wanted",
    [SearchSpec(1), SearchSpec(3, (100, 2000, math.inf)), SearchSpec(label="code")],
    ids=str,
)
def test_pruned_search_matches_brute_force(monkeypatch, wanted, batch_rows):
    monkeypatch.setattr(search, "_PAIRS_AT_ONCE", 30)
    monkeypatch.setattr(search, "_FEW_STOPS", 0)
    rng = random.Random(1)
    block_sizes = [(120, 200), (0, 5), (5, 0), (2, 40), (1, 1)]
    rows = [
        row
        for block_id, size in enumerate(block_sizes)
        for row in _generate_block(rng, block_id, *size)
    ]
    input_table = pa.table(
        list(map(list, zip(*rows))),
        ["block", "longitude", "latitude", "code", STOP_ID, N_STOPS],
    )
    result_table = pa.Table.from_batches(
        search_blocks(
            iter(input_table.to_batches(batch_rows)), ["block"], ["block"], wanted
        )
    )

    for origin, result in zip(
        [row for row in rows if not row.stop_id], result_table.to_pylist(), strict=True
    ):
        stops = [row for row in rows if row.stop_id and row.block == origin.block]
        expected_counts = [
            sum(stop.n_stops for stop in stops if metres(origin, stop) < radius)
            for radius in wanted.radii_m
        ]
        candidates = [
            stop for stop in stops if not wanted.label or stop.code != origin.code
        ]
        expected_nearest = sorted(
            (metres(origin, stop), stop.stop_id, stop.n_stops) for stop in candidates
        )[: wanted.k]
        assert [result[name] for name in wanted.count_columns] == expected_counts
        assert [tuple(stop.values()) for stop in result["nearest"]] == [
            pytest.approx(stop) for stop in expected_nearest
        ]


@pytest.mark.parametrize(
    "settings",
    [{"k": 0}, {"k": 2, "label": "code"}, {"radii_m": (5,), "label": "code"}],
)
def test_search_spec_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        SearchSpec(**settings)
