"""Find pairs of nearby reports of the same offence whose shared codes are unlikely by chance.

A pair's ``log_chance`` is the larger of its two ``log_company`` values plus the log frequency of
each shared code. Reports are partitioned into space-time tiles that overlap by the search range,
and each task searches one batch of tiles at a time. A report is therefore shuffled about 1.5 times
regardless of its number of codes or neighbours, and candidate pairs are never shuffled or stored.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from beatbook.functions import double, to_aliased_columns
from beatbook.operators.proximity import in_reach, with_position

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REACHES_PER_TILE = 10
PAIRS_AT_ONCE = 100_000

_BATCH_KEYS = ("crm_cd", "batch")
# Tolerance for pruning filters, so that rounding errors never drop a valid pair.
_MARGIN = 1e-6

IndexPairs = tuple[np.ndarray, np.ndarray]


def find_coincident_pairs(
    reports: DataFrame,
    offences: DataFrame,
    code_lists: Sequence[str],
    label: str,
    radius_km: float,
    max_days: int,
    max_log_chance: float,
) -> DataFrame:
    """Return pairs in range that share a code and score at most ``max_log_chance``.

    ``offences`` has one row per ``crm_cd``, with its codes' ``log_shares`` in descending order and
    its number of ``batches``. ``reports`` has ``dr_no``, ``crm_cd``, ``batches``, ``day``, ``lat``,
    ``lon``, ``log_company`` and the ``code_lists`` columns, which hold descending indexes into
    ``log_shares``. Each of those columns is searched independently, and ``code_list`` is its
    zero-based index. ``a`` and ``b`` hold the ``label`` expression evaluated for the two reports.

    The result may contain duplicate pairs. Identical reports are linked only through the one with
    the lowest ``dr_no``.
    """
    axes = {f"_{axis}": (f"position.{axis}", radius_km + _MARGIN) for axis in "xyz"}
    axes["_period"] = ("unix_date(day)", max_days + 1)
    tiled = with_position(reports)
    for name, (value, overlap) in axes.items():
        tile_size = double(overlap * REACHES_PER_TILE)
        first_tile = f"floor({value} / {tile_size})"
        last_tile = f"floor(({value} + {double(overlap)}) / {tile_size})"
        tiled = tiled.selectExpr(
            "*", f"explode(sequence({first_tile}, {last_tile})) AS {name}"
        )
    tile_key = f"hash({', '.join(axes)})"
    batch_columns = to_aliased_columns(
        tile=tile_key,
        batch=f"pmod({tile_key}, batches)",
        log_shares="array()::array<double>",
    )
    tiled = tiled.select(
        "crm_cd",
        "dr_no",
        "day",
        "lat",
        "lon",
        "log_company",
        *code_lists,
        *batch_columns,
    )

    # Pass log_shares as one extra row per batch. Report rows use an empty array in that column
    # because Spark is very slow at converting consecutive null arrays to Arrow.
    share_rows = offences.selectExpr(
        "crm_cd", "log_shares", "explode(sequence(0, batches - 1)) batch"
    )
    batched = with_position(
        tiled.unionByName(share_rows, allowMissingColumns=True).repartition(
            *_BATCH_KEYS
        )
    )
    event_hashes = {
        f"{name}_event": f"xxhash64(lat, lon, {name})" for name in code_lists
    }
    derived_columns = to_aliased_columns(
        label=label, day="unix_date(day)", **event_hashes
    )
    passthrough_columns = (
        "log_shares",
        "tile",
        "dr_no",
        "position",
        "log_company",
        *code_lists,
    )
    batched = batched.select(*_BATCH_KEYS, *passthrough_columns, *derived_columns)

    def search_batch(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(record_batches))
        log_shares = table["log_shares"].combine_chunks().flatten().to_numpy()
        table = table.filter(table["tile"].is_valid()).sort_by(
            "dr_no", null_placement="at_start"
        )
        labels, positions = (
            table[name].combine_chunks() for name in ("label", "position")
        )
        limits = radius_km, max_days, max_log_chance
        for list_idx, name in enumerate(code_lists if table.num_rows else ()):
            for a, b, log_chance in _score_pairs(table, name, log_shares, *limits):
                matches = {
                    "code_list": np.full(len(a), list_idx, np.int8),
                    "log_chance": log_chance,
                }
                matches |= {"a": labels.take(a), "position": positions.take(a)}
                matches |= {"b": labels.take(b), "other_position": positions.take(b)}
                yield pa.record_batch(matches)

    schema = (
        "code_list tinyint, log_chance double, "
        "a {label}, position {position}, b {label}, other_position {position}"
    ).format_map(dict(batched.dtypes))
    pairs = in_reach(
        batched.groupBy(*_BATCH_KEYS).applyInArrow(search_batch, schema),
        radius_km,
        None,
    )
    return pairs.select("code_list", "a", "b", "log_chance")


def _score_pairs(
    reports: pa.Table,
    code_list: str,
    log_shares: np.ndarray,
    radius_km: float,
    max_days: int,
    max_log_chance: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indexes and log chances of matches; ``reports`` must be sorted by ``dr_no``."""
    tile, day, event_hash = (
        reports[name].to_numpy() for name in ("tile", "day", f"{code_list}_event")
    )
    time_key = (tile.astype(np.int64) << 31) + day
    order = np.lexsort((event_hash, time_key))
    is_canonical = np.r_[
        True, (np.diff(time_key[order]) != 0) | (np.diff(event_hash[order]) != 0)
    ]
    canonical_rows = order[is_canonical]

    code_arrays = reports[code_list].take(canonical_rows).combine_chunks()
    offsets = code_arrays.offsets.to_numpy().astype(np.int64)
    code = code_arrays.values.to_numpy()
    sizes, share = np.diff(offsets), log_shares[code]
    event_idx = np.repeat(np.arange(len(canonical_rows)), sizes)
    event_code_keys = (event_idx << 32) - code
    log_company = reports["log_company"].to_numpy()[canonical_rows]
    axes = [axis.to_numpy()[canonical_rows] for axis in reports["position"].flatten()]

    canonical_idx = np.cumsum(is_canonical) - 1
    log_chance = (log_company + np.bincount(event_idx, share, len(canonical_rows)))[
        canonical_idx
    ]
    is_match = (
        ~is_canonical & (sizes[canonical_idx] > 0) & (log_chance <= max_log_chance)
    )
    yield canonical_rows[canonical_idx[is_match]], order[is_match], log_chance[is_match]

    excess = log_company - max_log_chance - _MARGIN
    for a, b in _generate_candidate_pairs(
        time_key[canonical_rows],
        day[canonical_rows],
        excess,
        offsets,
        code,
        share,
        max_days,
    ):
        is_close = (
            sum((axis[a] - axis[b]) ** 2 for axis in axes) <= (radius_km + _MARGIN) ** 2
        )
        is_close &= a != b
        a, b = a[is_close], b[is_close]
        a, b = np.divmod(np.unique(np.minimum(a, b) << 32 | np.maximum(a, b)), 2**32)
        a, b = np.where(sizes[a] <= sizes[b], (a, b), (b, a))
        pair_idx, code_idx = _expand_ranges(offsets[a], offsets[a + 1])
        probe_keys = (b[pair_idx] << 32) - code[code_idx]
        is_shared = (
            event_code_keys.take(
                np.searchsorted(event_code_keys, probe_keys), mode="clip"
            )
            == probe_keys
        )
        pair_idx = pair_idx[is_shared]
        code_idx = code_idx[is_shared]
        log_chance = np.maximum(log_company[a], log_company[b]) + np.bincount(
            pair_idx, share[code_idx], len(a)
        )
        is_match = (np.bincount(pair_idx, minlength=len(a)) > 0) & (
            log_chance <= max_log_chance
        )
        yield canonical_rows[a[is_match]], canonical_rows[b[is_match]], log_chance[
            is_match
        ]


def _generate_candidate_pairs(
    time_key: np.ndarray,
    day: np.ndarray,
    excess: np.ndarray,
    offsets: np.ndarray,
    code: np.ndarray,
    share: np.ndarray,
    max_days: int,
) -> Iterator[IndexPairs]:
    """Yield candidate pairs that share a tile and are at most ``max_days`` apart.

    The candidates include every pair whose shared codes offset its ``excess`` over the score
    threshold. Events are blocked on growing subsets of their codes, rarest first. Once a subset is
    rare enough or its block is small, the event is paired with the rest of the block and stops
    extending that subset. Events that share only common codes are therefore rarely compared, even
    in dense areas. If blocking would cost more than a full scan of an event's neighbours, it is
    paired with all of them instead.
    """
    window_start, window_end = _find_window_bounds(time_key, max_days)
    prefix_sums = np.r_[0, np.cumsum(share)]
    event = np.arange(len(time_key))
    block = (time_key - day) >> 31
    start = offsets[:-1]
    while len(event):
        end = offsets[event + 1]
        entry, code_idx = _expand_ranges(start, end)
        is_feasible = (excess + prefix_sums[end])[entry] <= prefix_sums[code_idx]
        entry = entry[is_feasible]
        code_idx = code_idx[is_feasible]
        block = np.unique((block[entry] << 31) + code[code_idx], return_inverse=True)[1]
        time_key = (block << 31) + day[event[entry]]
        order = np.argsort(time_key)
        block_start, block_end = _find_window_bounds(time_key[order], max_days)
        entry = entry[order]
        code_idx = code_idx[order]
        block = block[order]
        event = event[entry]
        excess = excess[entry] + share[code_idx]
        start = code_idx + 1

        num_candidates = block_end - block_start - 1
        num_remaining_codes = end[entry] - start
        should_emit = (excess <= 0) | (num_candidates <= num_remaining_codes)
        blocking_cost = np.bincount(
            event, np.where(should_emit, num_candidates, num_remaining_codes), len(day)
        )
        use_full_scan = blocking_cost > window_end - window_start
        yield from _expand_ranges_in_chunks(
            np.flatnonzero(use_full_scan), window_start, window_end
        )
        for left, right in _expand_ranges_in_chunks(
            np.flatnonzero(should_emit & ~use_full_scan[event]), block_start, block_end
        ):
            yield event[left], event[right]
        is_active = ~should_emit & ~use_full_scan[event]
        event = event[is_active]
        block = block[is_active]
        excess = excess[is_active]
        start = start[is_active]


def _find_window_bounds(sorted_values: np.ndarray, radius: int) -> IndexPairs:
    """Return the half-open index range of the values within ``radius`` of each value."""
    return np.searchsorted(sorted_values, sorted_values - radius), np.searchsorted(
        sorted_values, sorted_values + radius, "right"
    )


def _expand_ranges(starts: np.ndarray, ends: np.ndarray) -> IndexPairs:
    """Expand half-open ranges into parallel arrays of range indexes and values."""
    sizes = ends - starts
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return range_idx, np.arange(len(range_idx)) + np.repeat(
        ends - np.cumsum(sizes), sizes
    )


def _expand_ranges_in_chunks(
    selected: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[IndexPairs]:
    """Run ``_expand_ranges`` on ``selected`` ranges in chunks of about ``PAIRS_AT_ONCE`` values."""
    chunk_ids = np.cumsum(ends[selected] - starts[selected]) // PAIRS_AT_ONCE
    for chunk in np.split(selected, np.flatnonzero(np.diff(chunk_ids)) + 1):
        range_idx, values = _expand_ranges(starts[chunk], ends[chunk])
        yield chunk[range_idx], values
