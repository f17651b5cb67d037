"""SimHash near-duplicate detection, using deletion-variant signatures for candidate generation.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, at least one segment differs by at
most one bit. Each segment is therefore indexed both as is and with each bit masked by a wildcard. Fingerprints are
joined on these signatures and verified against the full Hamming distance, with no false negatives.

Fingerprints are deduplicated before the search, and skewed signatures are split into tiles of bounded size. In a
large corpus most fingerprints in a tile share their signature by chance, so dense tiles are joined on additional bits
before pairs are generated. Each task emits a spanning forest of its matches rather than every pair in a group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderloom.llm.arrays import mix64, concat_ranges
from orderloom.llm.words import encode_utf8
from orderloom.operators.components import find_connected_components
from orderloom.operators.skew import salted_join
from orderloom.sources.scratch import ScratchSpace, save

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_PAIR_BATCH_SIZE = 2**20
_ROW_BATCH_SIZE = 2**18
# Sorting a row once per band costs about as much as verifying this many pairs.
_PAIRS_PER_SORTED_ROW = 128
# Banding can emit the same pair several times, so it must reduce a tile's pair count by this factor to pay off.
_MIN_PRUNING_GAIN = 4

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SimHashConfig:
    """Two texts match if the fingerprints of their `shingle_words`-word shingles are within Hamming distance
    `max_distance`. `tile_rows` is the approximate fingerprint count per tile side and affects only the query plan.
    """

    shingle_words: int = 4
    max_distance: int = 4
    tile_rows: int = 1024

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance < _FINGERPRINT_BITS
            or self.tile_rows < 1
        ):
            raise ValueError(f"not a usable similarity: {self}")


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of the full text as a long: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, A-Z is lowercased, and every occurrence of a shingle is counted. A text with
    fewer than `shingle_words` words forms a single shingle. A null text or one with no words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(encode_utf8(text))


def group_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return doc_id, `fingerprint` and `component_id` for each row of `docs` (doc_id, text). The component_id is the
    smallest doc_id in the row's connected component, including its own.

    Texts with no words match each other and form one group. Duplicate rows each produce an output row. Rows with a
    null id are grouped too, but component_id is null only if every id in the group is null. Sharing an id does not
    make rows match. Empty input returns no rows, and other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, config)
    grouped = salted_join(
        fingerprints,
        _find_group_representatives(fingerprints, config),
        ["fingerprint"],
        spread_by="identity",
        how="inner",
    )
    return grouped.select(
        "identity.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` group, with all columns unchanged.

    The row with the smallest doc_id is kept, with nulls sorted last. Ties are broken by a content hash.
    """
    representatives = _find_group_representatives(
        _compute_fingerprints(docs, config), config
    ).filter("leads")
    dedup_window = Window.partitionBy("leader").orderBy("content")
    content_hash = F.xxhash64(F.struct("*").withField("text", F.lit("")).cast("string"))
    return (
        docs.select(
            F.struct("*").alias("row"),
            _row_key().alias("leader"),
            content_hash.alias("content"),
        )
        .withColumn("place", F.row_number().over(dedup_window))
        .filter(F.col("place") == 1)
        .join(representatives, "leader", "left_semi")
        .select("row.*")
    )


def build_spanning_edges(
    fingerprints: DataFrame, config: SimHashConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return edges from `node` to a smaller `target` over the distinct `fingerprint` values. The edges form the same
    connected components as the full set of matching pairs."""
    values = fingerprints.select("fingerprint")
    segment_masks = _segment_masks(config.max_distance)
    skewed_signatures = scratch.save(
        _find_skewed_signatures(values, segment_masks, config.tile_rows)
    )
    indexed = values.select(
        "fingerprint", F.inline(_segment_variants(segment_masks))
    ).select(
        "fingerprint",
        _signature("fingerprint"),
        F.coalesce(
            "side", F.col("fingerprint").bitwiseAND(F.col("wildcard")) != 0
        ).alias("side"),
    )
    # Hash each fingerprint to one block on its side, then replicate it to one tile per block on the opposite side.
    num_blocks = F.coalesce("blocks", F.lit(1))
    own_block = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    other_block = F.col("other")
    tile = F.when(F.col("side"), other_block * num_blocks + own_block).otherwise(
        own_block * num_blocks + other_block
    )
    return (
        salted_join(indexed, skewed_signatures, ["signature"], spread_by="fingerprint")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select(F.xxhash64("signature", tile).alias("tile"), "side", "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(
            partial(_join_tiles, max_distance=config.max_distance),
            "node long, target long",
        )
    )


def generate_candidate_pairs(
    tiles: np.ndarray, sides: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[Pairs]:
    """Yield candidate pairs covering all matches across each tile's sides. Rows must be sorted by tile and side.

    Matching fingerprints agree on at least one of `max_distance` + 1 interleaved bit bands. Dense tiles are joined on
    each band in turn, unless their fingerprints are too similar for banding to prune many pairs.
    """
    _, left_counts, right_counts = _find_key_runs(tiles, sides)
    tile_sizes = left_counts + right_counts
    pair_counts = left_counts * right_counts
    tile_indices = np.repeat(np.arange(len(tile_sizes)), tile_sizes)
    is_dense = pair_counts > _PAIRS_PER_SORTED_ROW * tile_sizes
    dense_rows = np.flatnonzero(is_dense[tile_indices])
    band_joins = []
    banded_pair_counts = np.zeros(len(tile_sizes), np.int64)
    for first_bit in range(max_distance + 1):
        band_mask = np.uint64(
            sum(2**bit for bit in range(first_bit, _FINGERPRINT_BITS, max_distance + 1))
        )
        keys = mix64(tiles[dense_rows].view(np.uint64)) ^ (
            fingerprints[dense_rows].view(np.uint64) & band_mask
        )
        order = np.lexsort((sides[dense_rows], keys))
        keys, rows = keys[order], dense_rows[order]
        run_starts, left_counts, right_counts = _find_key_runs(keys, sides[rows])
        np.add.at(
            banded_pair_counts,
            tile_indices[rows[run_starts]],
            left_counts * right_counts,
        )
        band_joins.append((keys, rows))
    use_banding = (is_dense & (banded_pair_counts * _MIN_PRUNING_GAIN < pair_counts))[
        tile_indices
    ]
    yield from _merge_join(
        tiles[~use_banding], sides[~use_banding], fingerprints[~use_banding]
    )
    for keys, rows in band_joins:
        selected = use_banding[rows]
        yield from _merge_join(
            keys[selected], sides[rows[selected]], fingerprints[rows[selected]]
        )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _row_key() -> Column:
    """Build a key that distinguishes rows with duplicate or null ids by text hash, and sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("nameless"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _compute_fingerprints(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    fingerprint_col = fingerprint("text", config.shingle_words)
    return save(
        docs.select(_row_key().alias("identity"), fingerprint_col.alias("fingerprint"))
    )


def _find_group_representatives(
    fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Map each distinct fingerprint to its group's smallest row key (`leader`); `leads` flags that row's fingerprint."""
    with ScratchSpace(fingerprints.sparkSession) as scratch:
        min_row_keys = scratch.save(
            fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
        )
        roots = find_connected_components(
            build_spanning_edges(min_row_keys, config, scratch), scratch
        )
        members = scratch.save(
            min_row_keys.join(
                roots, F.col("fingerprint") == F.col("node"), "left"
            ).select(
                "fingerprint",
                "first",
                F.coalesce("target", "fingerprint").alias("root"),
            )
        )
        representatives = members.groupBy("root").agg(F.min("first").alias("leader"))
        joined = salted_join(
            members, representatives, ["root"], spread_by="fingerprint", how="inner"
        )
        return save(
            joined.select(
                "fingerprint",
                "leader",
                (F.col("first") == F.col("leader")).alias("leads"),
            )
        )


def _segment_masks(max_distance: int) -> list[int]:
    num_segments = max_distance // 2 + 1
    return [
        2**high - 2**low
        for low, high in pairwise(
            _FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)
        )
    ]


def _signed_long_literal(bits: int) -> Column:
    return F.lit(
        bits - 2**_FINGERPRINT_BITS if bits >> (_FINGERPRINT_BITS - 1) else bits
    ).cast("long")


def _segment_variants(segment_masks: list[int]) -> Column:
    """Build an array of variants, pairing each `segment` with each of its `wildcard` bits.

    The masked bit determines a fingerprint's join `side`, so segments that differ only in that bit are paired once.
    Identical segments are paired through the variant with no wildcard, which is emitted on both sides.
    """
    variants = [
        (mask, 2**bit, None)
        for mask in segment_masks
        for bit in range(_FINGERPRINT_BITS)
        if mask >> bit & 1
    ]
    variants += [(mask, 0, side) for mask in segment_masks for side in (False, True)]
    return F.array(
        *(
            F.struct(
                _signed_long_literal(mask).alias("segment"),
                _signed_long_literal(bit).alias("wildcard"),
                F.lit(side).alias("side"),
            )
            for mask, bit, side in variants
        )
    )


def _signature(bits: str) -> Column:
    """Hash a variant's fixed bit positions and their values. Collisions only add extra candidates."""
    fixed_mask = F.col("segment").bitwiseXOR(F.col("wildcard"))
    return F.xxhash64(fixed_mask, F.col(bits).bitwiseAND(fixed_mask)).alias("signature")


def _find_skewed_signatures(
    fingerprints: DataFrame, segment_masks: list[int], tile_rows: int
) -> DataFrame:
    """Return the signatures that must be split into multiple `blocks`. Each side of a signature has a single segment
    value, so it is enough to count segment values rather than their variants."""
    return (
        fingerprints.select(
            "fingerprint",
            F.explode(F.array(*map(_signed_long_literal, segment_masks))).alias(
                "counted"
            ),
        )
        .groupBy(
            "counted", F.col("fingerprint").bitwiseAND(F.col("counted")).alias("bits")
        )
        .count()
        .filter(F.col("count") > tile_rows)
        .select("*", F.inline(_segment_variants(segment_masks)))
        .filter(F.col("segment") == F.col("counted"))
        .groupBy(_signature("bits"))
        .agg(F.ceil(F.max("count") / tile_rows).alias("blocks"))
    )


def _join_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_tile(batches):
        tiles, sides, fingerprints = (column.to_numpy() for column in table.columns)
        nodes = targets = fingerprints[:0]
        for left, right in generate_candidate_pairs(
            tiles, sides, fingerprints, max_distance
        ):
            distance = np.bitwise_count((left ^ right).view(np.uint64))
            is_match = (distance > 0) & (distance <= max_distance)
            nodes, targets = _build_spanning_forest(
                np.append(nodes, left[is_match]), np.append(targets, right[is_match])
            )
        yield pa.record_batch({"node": nodes, "target": targets})


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by tile so that no tile is split across tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= _ROW_BATCH_SIZE:
            table = pa.Table.from_batches(buffered)
            tiles = table["tile"].to_numpy()
            last_tile_start = np.searchsorted(tiles, tiles[-1])
            buffered = table.slice(last_tile_start).to_batches()
            if last_tile_start:
                yield table.slice(0, last_tile_start)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_key_runs(
    keys: np.ndarray, sides: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each key's start index and its left and right row counts. Rows must be sorted by key and side."""
    run_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    right_counts = np.add.reduceat(sides.astype(np.int64), run_starts)
    return (
        run_starts,
        np.diff(run_starts, append=len(keys)) - right_counts,
        right_counts,
    )


def _merge_join(
    keys: np.ndarray, sides: np.ndarray, fingerprints: np.ndarray
) -> Iterator[Pairs]:
    """Merge-join the two sides, yielding pairs in batches of bounded size. Rows must be sorted by key and side."""
    run_starts, left_counts, right_counts = _find_key_runs(keys, sides)
    left_counts = np.where(right_counts > 0, left_counts, 0)
    left_rows = concat_ranges(run_starts, left_counts)
    match_counts = np.repeat(right_counts, left_counts)
    match_starts = np.repeat(run_starts + left_counts, left_counts)
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(match_counts) // _PAIR_BATCH_SIZE)) + 1
    )
    for batch in np.split(np.arange(len(left_rows)), split_points):
        yield np.repeat(
            fingerprints[left_rows[batch]], match_counts[batch]
        ), fingerprints[concat_ranges(match_starts[batch], match_counts[batch])]


def _build_spanning_forest(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to one per non-root node, pointing to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.append(sources, targets), return_inverse=True)
    endpoints = endpoints.reshape(2, len(sources))
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[roots] != nodes
    return nodes[is_non_root], nodes[roots[is_non_root]]
