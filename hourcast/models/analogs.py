"""Approximate nearest-neighbour search for analog days: earlier days with a similar profile.

Daily profiles are sorted by the Z-order of their top principal components, which keeps most
similar profiles close together. Each block of sorted rows is then searched along with its two
adjacent blocks. Several randomly rotated orderings compensate for the discontinuities of any
single Z-order curve. Range partitioning balances the load even when the data is skewed.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hourcast.functions.times import HOURS_PER_DAY
from hourcast.models.profiles import compute_principal_components
from hourcast.operators.top_rows import deduplicate_by_key
from hourcast.plans.curves import build_daily_profiles
from hourcast.schema import DAY_KEY
from hourcast.session import (
    checkpoint,
    pickle_module_by_value,
    get_shuffle_partitions,
    stash,
)
from hourcast.sources.inputs import read_input

pickle_module_by_value(__name__)
log = logging.getLogger(__name__)

# Number of principal components in the Z-order key, each quantized to 16 bits.
Z_ORDER_COMPONENTS = 6

# Quantization step. A grid of 2^16 steps covers daily means from -100 to 100 degrees Celsius.
Z_ORDER_STEP_C = 1 / 64

ORDERINGS_PER_PASS = 3

# A task holds a few blocks of up to this size. Beyond it, fall back to an exact search.
MAX_BLOCK_SIZE = 1 << 15

# Number of profiles also searched exactly; enough to estimate a 97% share to within +/-1%.
AUDIT_SAMPLE_SIZE = 400

# Number of earliest profiles added to every block's candidates, so that a profile gets
# an analog whenever an earlier day exists.
FALLBACK_PROFILES = 32

# Process profiles in chunks to keep the distance matrix small, even for large blocks.
_ROWS_PER_CHUNK = 256

_ANALOG_FIELDS = pa.schema(
    {
        "location_name": pa.string(),
        "forecast_day": pa.date32(),
        "analog_location": pa.string(),
        "analog_day": pa.date32(),
        "distance": pa.float64(),
    }
)
_ANALOG_SCHEMA = from_arrow_schema(_ANALOG_FIELDS)

_Batches = Iterator[pa.RecordBatch]


def find_approx_analog_days(
    forecasts: DataFrame,
    tolerance: float = 1.25,
    min_share: float = 0.97,
    block_size: int = 256,
) -> DataFrame:
    """Match each complete daily profile to its approximate nearest earlier one at any location.

    Results are audited against an exact search on a random sample. The search repeats with new
    orderings and double the block size until `min_share` of the sample have an analog within
    `tolerance` times the exact nearest distance. A result that fails the audit is never returned.
    """
    profiles = checkpoint(build_daily_profiles(forecasts))
    components = compute_principal_components(profiles, Z_ORDER_COMPONENTS).vectors
    key_hash = F.xxhash64(*DAY_KEY)
    earliest = (
        profiles.orderBy("forecast_day", key_hash).limit(FALLBACK_PROFILES).toArrow()
    )
    audit_sample = profiles.orderBy(key_hash).limit(AUDIT_SAMPLE_SIZE).toArrow()
    exact_distances = stash(
        profiles.mapInArrow(partial(_search_exact, audit_sample), _ANALOG_SCHEMA)
        .groupBy(*DAY_KEY)
        .agg(F.min("distance").alias("nearest"))
    )
    within_tolerance = (F.col("distance") <= tolerance * F.col("nearest")).cast(
        "double"
    )

    best_matches = None
    for iteration in count():
        if block_size * 2**iteration > MAX_BLOCK_SIZE:
            log.warning("No ordering keeps similar days together; comparing them all")
            return _select_best_matches(_search_tiles(profiles))
        search = partial(_search_blocks, earliest, block_size * 2**iteration)
        matches = _sort_by_z_order(profiles, components, seed=iteration).mapInArrow(
            search, _ANALOG_SCHEMA
        )
        best_matches = checkpoint(
            _select_best_matches(
                matches if best_matches is None else matches.union(best_matches)
            )
        )
        share = (
            best_matches.join(exact_distances, DAY_KEY)
            .agg(F.avg(within_tolerance))
            .first()[0]
        )
        if share is None or share >= min_share:
            return best_matches


def _search_tiles(profiles: DataFrame) -> DataFrame:
    """Compare all pairs of blocks to find each profile's nearest earlier match in every block."""
    num_blocks = math.ceil(profiles.count() / MAX_BLOCK_SIZE) or 1
    block_id = F.pmod(F.xxhash64(*DAY_KEY), F.lit(num_blocks)).cast("int")
    all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    query_groups, candidate_groups = (
        profiles.select("*", row.alias("row"), column.alias("column")).groupBy(
            "row", "column"
        )
        for row, column in [(block_id, all_block_ids), (all_block_ids, block_id)]
    )

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        chunked_queries = pa.Table.from_batches(
            queries.to_batches(_ROWS_PER_CHUNK), queries.schema
        )
        matches = _search_exact(
            chunked_queries, filter(len, candidates.combine_chunks().to_batches())
        )
        return pa.Table.from_batches(list(matches), _ANALOG_FIELDS)

    return query_groups.cogroup(candidate_groups).applyInArrow(
        search_tile, _ANALOG_SCHEMA
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        matches, DAY_KEY, "distance", F.desc("analog_day"), "analog_location"
    )


def _sort_by_z_order(
    profiles: DataFrame, components: np.ndarray, seed: int
) -> DataFrame:
    """Replicate the profiles once per random ordering, then sort by ordering and Z-value."""
    rng = np.random.default_rng(seed)
    shape = (ORDERINGS_PER_PASS, Z_ORDER_COMPONENTS)
    rotations = np.linalg.qr(rng.normal(size=(*shape, Z_ORDER_COMPONENTS))).Q
    projections = rotations[:, :, : len(components)] @ components / Z_ORDER_STEP_C
    add_z_values = partial(
        _assign_z_values, projections, rng.uniform(0, 2**16, size=shape)
    )
    sort_keys = ["ordering", "z_order", F.xxhash64(F.lit(seed), "ordering", *DAY_KEY)]
    return (
        profiles.mapInArrow(
            add_z_values, f"{profiles.schema.toDDL()}, ordering int, z_order binary"
        )
        .repartitionByRange(get_shuffle_partitions(profiles.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(*profiles.columns)
    )


def _curves_to_numpy(profiles: pa.RecordBatch) -> np.ndarray:
    return profiles["curve"].flatten().to_numpy().reshape(-1, HOURS_PER_DAY)


def _days_to_numpy(profiles: pa.RecordBatch) -> np.ndarray:
    return profiles["forecast_day"].cast(pa.int32()).to_numpy()


def _assign_z_values(
    projections: np.ndarray, shifts: np.ndarray, batches: _Batches
) -> _Batches:
    """Emit each profile once per ordering with its Z-value (bit-interleaved grid coordinates)."""
    for batch in batches:
        for ordering, (projection, shift) in enumerate(zip(projections, shifts)):
            grid = np.mod(
                _curves_to_numpy(batch) @ projection.T + shift, 2**16
            ).astype(">u2", order="C")
            bits = np.unpackbits(grid.view(np.uint8), axis=1).reshape(
                len(batch), -1, 16
            )
            z_values = np.packbits(
                bits.transpose(0, 2, 1).reshape(len(batch), -1), axis=1
            )
            with_ordering = batch.append_column(
                "ordering", pa.repeat(np.int32(ordering), len(batch))
            )
            yield with_ordering.append_column(
                "z_order", pa.array(map(bytes, z_values), pa.binary())
            )


def _search_exact(audited: pa.Table, batches: _Batches) -> _Batches:
    for candidates in batches:
        yield from (
            _find_nearest_earlier(profiles, candidates)
            for profiles in audited.to_batches()
        )


def _search_blocks(earliest: pa.Table, block_size: int, batches: _Batches) -> _Batches:
    prev_block = None
    for block, next_block in pairwise(chain(_rebatch(batches, block_size), [None])):
        candidate_blocks = [
            batch for batch in (prev_block, block, next_block) if batch is not None
        ]
        candidates = pa.concat_batches(candidate_blocks + earliest.to_batches())
        yield from (
            _find_nearest_earlier(chunk, candidates)
            for chunk in _rebatch(iter([block]), _ROWS_PER_CHUNK)
        )
        prev_block = block


def _rebatch(batches: _Batches, size: int) -> _Batches:
    """Regroup the input into batches of `size` rows. The last batch may be smaller."""
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch]) if remainder else batch
        aligned_length = len(combined) - len(combined) % size
        yield from (
            combined.slice(start, size) for start in range(0, aligned_length, size)
        )
        remainder = (
            [combined.slice(aligned_length)] if aligned_length < len(combined) else []
        )
    yield from remainder


def _find_nearest_earlier(
    profiles: pa.RecordBatch, candidates: pa.RecordBatch
) -> pa.RecordBatch:
    query_curves = _curves_to_numpy(profiles)
    candidate_curves = _curves_to_numpy(candidates)
    query_days = _days_to_numpy(profiles)
    candidate_days = _days_to_numpy(candidates)
    # Squared distance minus the query's squared norm, which is constant across its candidates.
    scores = -2 * query_curves @ candidate_curves.T
    scores += (candidate_curves * candidate_curves).sum(axis=1)
    np.putmask(scores, query_days[:, None] <= candidate_days, np.inf)
    nearest_idx = scores.argmin(axis=1)
    analogs = candidates.take(nearest_idx)
    matches = {
        **{name: profiles[name] for name in DAY_KEY},
        "analog_location": analogs["location_name"],
        "analog_day": analogs["forecast_day"],
        "distance": np.linalg.norm(
            query_curves - candidate_curves[nearest_idx], axis=1
        ),
    }
    return pa.record_batch(matches).filter(query_days > candidate_days[nearest_idx])


def query_approx_analog_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a similar earlier day for each stored location-day, for analog forecasting."""
    return find_approx_analog_days(read_input(spark, data_dir, "weather_forecast"))
