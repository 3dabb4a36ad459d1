"""Final step of the nearest-stop search: compare each block's origins with the candidate stops selected by Spark."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stopreach.kernels import sphere

# Columns populated only on stop rows: the stop ID and the number of identical stops that the row represents.
STOP_ID, N_STOPS = "_stop_id", "_n_stops"
# Added to every chord bound so that floating-point error never excludes a stop. About a millimetre.
TOLERANCE = 1e-10

# Maximum number of pairwise distances held at once, sized to fit in the CPU cache.
_PAIRS_AT_ONCE = 32_000
# With this many candidates or fewer, pruning costs more than it saves.
_FEW_STOPS = 48
_SAME_POSITION_DEG = 1e-9


@dataclass(frozen=True)
class SearchSpec:
    """Search parameters: find each origin's ``k`` nearest stops and count the stops closer than each of ``radii_m``.

    If ``label`` is set, find only the nearest stop whose value in that column differs from the origin's.
    """

    k: int = 1
    radii_m: tuple[float, ...] = ()
    label: str | None = None

    def __post_init__(self) -> None:
        if self.k < 1 or (self.label and (self.k > 1 or self.radii_m)):
            raise ValueError(
                "A search finds at least one stop. With a label it finds just one and counts none."
            )

    @property
    def count_columns(self) -> list[str]:
        """Names of the per-radius count columns, such as ``n_stops_under_100``."""
        return [f"n_stops_under_{radius}" for radius in self.radii_m]


def search_blocks(
    batches: Iterator[pa.RecordBatch],
    block_keys: Sequence[str],
    kept: Sequence[str],
    search: SearchSpec,
) -> Iterator[pa.RecordBatch]:
    """Yield batches with each origin's ``kept`` columns, per-radius counts and list of ``nearest`` stops.

    Input must be sorted by block, with each block's stops ordered by ID and preceding its origins. Only the
    last block's stops are carried over between batches, so a block may have any number of origins.
    """
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        keys = np.stack([rows[key].to_numpy() for key in block_keys])
        block_starts = np.flatnonzero(
            np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)]
        )
        is_stop = rows[STOP_ID].is_valid().to_numpy(zero_copy_only=False)
        origin_starts = block_starts + np.add.reduceat(
            is_stop.astype(np.int64), block_starts
        )
        carryover = [rows[block_starts[-1] : origin_starts[-1]]]

        results = _SearchResults(rows, search)
        for start, origin_start, end in zip(
            block_starts, origin_starts, [*block_starts[1:], len(rows)]
        ):
            if start < origin_start < end:
                results.add(
                    np.arange(origin_start, end), np.arange(start, origin_start)
                )
        columns = [*rows.select(kept).columns, *results.to_columns()]
        yield pa.record_batch(
            columns, [*kept, *search.count_columns, "nearest"]
        ).filter(~is_stop)


class _SearchResults:
    """Accumulates per-radius counts and nearest stops for one batch. Origins and stops are passed as row indices."""

    def __init__(self, rows: pa.RecordBatch, search: SearchSpec):
        self._rows, self._k = rows, search.k
        self._lon = rows["longitude"].to_numpy()
        self._lat = rows["latitude"].to_numpy()
        self._n_stops = rows[N_STOPS].fill_null(0).to_numpy().astype(float)
        self._labels = (
            rows[search.label].dictionary_encode().indices.to_numpy()
            if search.label
            else None
        )
        self._limits = sphere.metres_to_haversine(np.array(search.radii_m, float))[
            :, None
        ]
        self._counts = np.zeros((len(search.radii_m), len(rows)))
        self._nearest = np.zeros((len(rows), search.k), np.int64)
        self._haversines = np.full((len(rows), search.k), np.inf)

    def add(self, origins: np.ndarray, stops: np.ndarray) -> None:
        """Search ``stops`` for each origin. Large origin sets are bisected, since compact groups prune more stops."""
        if len(stops) > _FEW_STOPS and len(origins) * len(stops) > _PAIRS_AT_ONCE:
            stops = self._narrow(origins, stops)
        if len(origins) > 1 and len(origins) * len(stops) > _PAIRS_AT_ONCE:
            for half in self._halves(origins):
                self.add(half, stops)
        elif len(stops):
            self._compare(origins, stops)

    def to_columns(self) -> list[pa.Array]:
        """Return one count column per radius, followed by a list column of nearest stops."""
        is_found = np.isfinite(self._haversines)
        stops = self._rows.select([STOP_ID, N_STOPS]).take(self._nearest[is_found])
        fields = [
            pa.array(sphere.haversine_to_metres(self._haversines[is_found])),
            *stops.columns,
        ]
        entries = pa.StructArray.from_arrays(
            fields, ["distance_m", "record_id", "n_stops"]
        )
        offsets = pa.array(np.r_[0, is_found.sum(axis=1).cumsum()], pa.int32())
        return [
            *map(pa.array, self._counts.astype(np.int64)),
            pa.ListArray.from_arrays(offsets, entries),
        ]

    def _halves(self, origins: np.ndarray) -> list[np.ndarray]:
        """Split at the midpoint of the longer axis to isolate outliers quickly. Coincident origins are split evenly."""
        coords = max(self._lon[origins], self._lat[origins], key=np.ptp)
        is_upper = coords > (coords.min() + coords.max()) / 2 + _SAME_POSITION_DEG
        return (
            [origins[is_upper], origins[~is_upper]]
            if is_upper.any()
            else np.array_split(origins, 2)
        )

    def _compare(self, origins: np.ndarray, stops: np.ndarray) -> None:
        dist = sphere.haversines(
            self._lon[origins, None],
            self._lat[origins, None],
            self._lon[stops],
            self._lat[stops],
        )
        self._counts[:, origins] += (dist < self._limits[:, None]) @ self._n_stops[
            stops
        ]
        if self._labels is not None:
            dist[self._labels[origins, None] == self._labels[stops]] = np.inf
        row_idx = np.arange(len(origins))
        for rank in range(min(self._k, len(stops))):
            min_idx = dist.argmin(axis=1)
            self._nearest[origins, rank], self._haversines[origins, rank] = (
                stops[min_idx],
                dist[row_idx, min_idx],
            )
            dist[row_idx, min_idx] = np.inf

    def _narrow(self, origins: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Prune stops using the origins' bounding circle and return those that still need pairwise comparison.

        A pruned stop cannot be among the nearest and falls on the same side of each search radius for every origin,
        so it is counted here in bulk.
        """
        lon, lat = self._lon[origins], self._lat[origins]
        centre = (lon.min() + lon.max()) / 2, (lat.min() + lat.max()) / 2
        radius = np.sqrt(sphere.haversines(*centre, lon, lat).max()) + TOLERANCE
        centre_dist = np.sqrt(
            sphere.haversines(*centre, self._lon[stops], self._lat[stops])
        )

        is_candidate = self._may_be_nearest(origins, stops, centre_dist, radius)
        is_candidate |= (np.abs(centre_dist - np.sqrt(self._limits)) <= radius).any(
            axis=0
        )
        self._counts[:, origins] += (
            ~is_candidate & (centre_dist**2 < self._limits)
        ) @ self._n_stops[stops, None]
        return stops[is_candidate]

    def _may_be_nearest(
        self,
        origins: np.ndarray,
        stops: np.ndarray,
        centre_dist: np.ndarray,
        radius: float,
    ) -> np.ndarray:
        """Return a mask of the stops that could be among any origin's nearest.

        If every origin has enough eligible stops within ``d`` of the centre, the triangle inequality rules out
        stops beyond ``d + 2 * radius``.
        """
        if self._labels is None:
            return centre_dist <= np.sort(centre_dist)[: self._k][-1] + 2 * radius
        labels = self._labels[stops]
        if np.ptp(self._labels[origins]) == 0:
            is_eligible = labels != self._labels[origins[0]]
            return is_eligible & (
                centre_dist
                <= centre_dist.min(where=is_eligible, initial=np.inf) + 2 * radius
            )
        # At least one of the two nearest distinct labels differs from any given origin's label.
        second_label_dist = centre_dist.min(
            where=labels != labels[centre_dist.argmin()], initial=np.inf
        )
        return centre_dist <= second_label_dist + 2 * radius
