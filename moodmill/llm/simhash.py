"""Find near-duplicate documents using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated before the search. A single tree over all of them would not fit on one
machine, and each search would visit much of it. Instead, the 64 bits are split into blocks, some of
which must match for two fingerprints to be near-duplicates (Manku et al., 2007), and one tree is
built per value of those blocks. Trees are hash-partitioned into cells of a few thousand nodes. An
oversized cell is split into shards, whose trees are broadcast to its other shards. The search is
exact, and tasks emit one edge from each node to its component's root rather than all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from moodmill.llm.bk_forest import BITS, BKForest
from moodmill.llm.components import find_connected_components, union_components
from moodmill.llm.findings import KeyBloomFilter
from moodmill.llm.frames import (
    checkpoint_and_clean_shuffle,
    document_key,
    quoted_col,
    unique_column_name,
    text_or_empty,
)
from moodmill.llm.skew import (
    hash_bucket,
    split_large_groups,
    with_group_minimum,
    with_salt,
)
from moodmill.llm.texts import apply_per_text
from moodmill.sources.storage import SharedPath, scratch_folder

_SEED = 42
_TREE_NODES = 256
_MAX_MASKS = 128
_NODE_BYTES = 24


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for near-duplicate detection with SimHash over word shingles.

    Two texts match if the Hamming distance between their fingerprints is at most ``radius``.
    ``shard_nodes`` and ``broadcast_bytes`` limit shard and broadcast sizes and do not affect the
    result.
    """

    shingle_words: int = 4
    radius: int = 4
    shard_nodes: int = 8192
    broadcast_bytes: int = 64 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius < BITS:
            raise ValueError(
                f"shingles need a word, and the radius must lie in 0..{BITS - 1}"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the signed 64-bit SimHash: the bits set in over half the XXH64 shingle hashes."""
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_size)))
        )
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
        majority = (
            bits.sum(axis=0, dtype=np.min_scalar_type(len(bits))) > len(bits) // 2
        )
        return int.from_bytes(np.packbits(majority).tobytes(), signed=True)

    def masks(self, n_fingerprints: int) -> list[int]:
        """Return bit masks such that any two matching fingerprints are equal under at least one.

        With ``radius + k`` blocks, at least k blocks are identical. k increases with the number of
        fingerprints, giving more and wider masks, so that trees stay small as the corpus grows.
        """
        n_equal_blocks = 1
        while (
            n_fingerprints
            > _TREE_NODES
            * 2 ** (BITS * n_equal_blocks / (self.radius + n_equal_blocks))
            and math.comb(self.radius + n_equal_blocks + 1, n_equal_blocks + 1)
            <= _MAX_MASKS
        ):
            n_equal_blocks += 1
        bits = np.int64(1) << np.arange(BITS)
        blocks = [
            int(block.sum())
            for block in np.array_split(bits, self.radius + n_equal_blocks)
        ]
        return [sum(subset) for subset in combinations(blocks, n_equal_blocks)]


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per input row, labelled with its connected component of near-duplicates.

    Output columns: ``doc_id``, ``key``, ``fingerprint``, ``component_id`` (the group's smallest id)
    and ``representative`` (true for that document).

    Null, empty and blank texts have fingerprint zero and are matched like any other. Long texts are
    never truncated. Duplicate rows each get the same result. Null ids sort last, and different
    texts with the same id are ordered by hash. Empty input gives empty output. Other columns are
    ignored.
    """
    fingerprint = apply_per_text(
        config.fingerprint, LongType(), text_or_empty(text_col).cast("binary")
    )
    fingerprinted_df = docs.select(
        quoted_col(id_col).alias("doc_id"),
        document_key(id_col, text_col).alias("key"),
        fingerprint.alias("fingerprint"),
    )
    salted_df = with_salt(checkpoint_and_clean_shuffle(fingerprinted_df), "key")
    with scratch_folder(docs.sparkSession) as scratch_dir:
        distinct_df = salted_df.groupBy("fingerprint").agg(
            F.expr("min(struct(doc_id IS NULL AS unnamed, doc_id, key)) AS leader"),
            F.collect_set("salt").alias("salts"),
        )
        distinct_df = checkpoint_and_clean_shuffle(distinct_df, scratch_dir)
        roots_df = find_connected_components(
            find_near_duplicate_edges(distinct_df, config, scratch_dir), scratch_dir
        )
        components_df = distinct_df.join(
            roots_df, F.expr("fingerprint = node"), "left"
        ).selectExpr(
            "fingerprint", "leader", "salts", "coalesce(root, fingerprint) AS root"
        )
        representatives_df = checkpoint_and_clean_shuffle(
            with_group_minimum(components_df, "root", "leader").selectExpr(
                "fingerprint", "explode(salts) AS salt", "minimum AS leader"
            )
        )
    return salted_df.join(representatives_df, ["fingerprint", "salt"]).selectExpr(
        "doc_id",
        "key",
        "fingerprint",
        "leader.doc_id AS component_id",
        "key = leader.key AS representative",
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one unchanged representative row per group from ``find_near_duplicate_groups``.

    If several rows have the representative's id and text, the one that sorts first as a string is
    kept. Two Bloom filters keep or drop most rows map-side, so only the rest are shuffled.
    """
    groups_df = find_near_duplicate_groups(
        docs, config, id_col=id_col, text_col=text_col
    )
    key_counts_df = checkpoint_and_clean_shuffle(
        groups_df.groupBy("key", "representative").count()
    )
    duplicate_filter = KeyBloomFilter(
        key_counts_df.filter("NOT representative OR count > 1")
    )
    keep_keys_df = checkpoint_and_clean_shuffle(
        duplicate_filter.passed(key_counts_df.filter("representative")).select("key")
    )
    keep_filter = KeyBloomFilter(keep_keys_df)

    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    keyed_df = docs.withColumn(key_col, document_key(id_col, text_col))
    tiebreaker = F.struct(
        *(quoted_col(name) for name in docs.columns if name != text_col)
    ).cast("string")
    deduplicated_df = (
        keep_filter.passed(duplicate_filter.passed(keyed_df, key_col), key_col)
        .withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
        )
        .filter(F.col(rank_col) == 1)
        .join(keep_keys_df.toDF(key_col), key_col, "left_semi")
    )
    return (
        duplicate_filter.stopped(keyed_df, key_col)
        .drop(key_col)
        .union(deduplicated_df.drop(key_col, rank_col))
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, config: SimHashConfig, scratch_dir: SharedPath
) -> DataFrame:
    """Return edges (``high``, ``low``) between the distinct ``fingerprint`` values that give the
    same connected components as all pairs within the radius would."""
    n_fingerprints = fingerprints.count()
    masks = config.masks(n_fingerprints)
    n_cells = max(1, math.ceil(2 * n_fingerprints * len(masks) / config.shard_nodes))
    tree_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    nodes_df = fingerprints.select(
        "fingerprint", F.explode(F.array(*tree_keys)).alias("tree")
    )
    nodes_df = nodes_df.withColumn("cell", hash_bucket(n_cells, "tree"))
    shards_df = checkpoint_and_clean_shuffle(
        split_large_groups(nodes_df, "cell", "fingerprint", config.shard_nodes)
        .groupBy("cell", "part")
        .applyInArrow(_build_shard, _SHARD_SCHEMA),
        scratch_dir,
    )
    shard_pairs_df = shards_df.selectExpr("forest", "forest AS probes")
    split_cells_df = shards_df.filter("parts > 1")
    n_split_nodes = split_cells_df.agg(F.sum(F.size("forest.values"))).first()[0]
    if n_split_nodes:
        forests_df = split_cells_df.select("cell", "part", "forest")
        if n_split_nodes * _NODE_BYTES <= config.broadcast_bytes:
            forests_df = F.broadcast(forests_df)
        probes_df = split_cells_df.filter("part > 0").selectExpr(
            "cell", "explode(sequence(0, part - 1)) AS part", "forest AS probes"
        )
        shard_pairs_df = shard_pairs_df.union(
            probes_df.join(forests_df, ["cell", "part"]).select("forest", "probes")
        )
    return shard_pairs_df.mapInArrow(
        partial(_search_shards, config.radius), "high BIGINT, low BIGINT"
    )


_SHARD_SCHEMA = (
    "cell BIGINT, part BIGINT, parts BIGINT,"
    " forest STRUCT<keys: ARRAY<BIGINT>, values: ARRAY<BIGINT>, edges: ARRAY<BIGINT>>"
)


def _build_shard(nodes: pa.Table) -> pa.Table:
    forest = BKForest.build(nodes["tree"].to_numpy(), nodes["fingerprint"].to_numpy())
    serialized = pa.StructArray.from_arrays(
        [pa.array([array]) for array in forest], forest._fields
    )
    return (
        nodes.select(["cell", "part", "parts"])
        .slice(0, 1)
        .append_column("forest", serialized)
    )


def _deserialize_forest(forest: pa.StructScalar) -> BKForest:
    return BKForest(*(forest[field].values.to_numpy() for field in BKForest._fields))


def _search_shards(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for forest, probes in zip(
            map(_deserialize_forest, batch["forest"]),
            map(_deserialize_forest, batch["probes"]),
        ):
            fingerprints, indices = np.unique_inverse(
                np.concatenate([forest.values, probes.values])
            )
            roots = np.arange(len(fingerprints))
            for probe, node in forest.search(probes.keys, probes.values, radius):
                union_components(
                    roots, indices[len(forest.values) + probe], indices[node]
                )
            is_non_root = fingerprints[roots] != fingerprints
            yield pa.record_batch(
                {
                    "high": fingerprints[is_non_root],
                    "low": fingerprints[roots[is_non_root]],
                }
            )
