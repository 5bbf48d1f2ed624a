"""Set similarity joins using MinHash LSH banding (Broder, 1997) and candidate verification.

Elements are encoded as 64-bit hashes. Large sets stay split into bounded-size parts throughout.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.ratios import ratio_at_least
from tillworks.operators.cleaning import with_customer_key
from tillworks.operators.columns import drop_nulls
from tillworks.operators.joins import Dimension, lookup
from tillworks.operators.parts import collect_in_parts, tiled_pairs
from tillworks.session import checkpoint


def similar_customers(
    lines: DataFrame,
    min_similarity: float = 0.6,
    min_codes: int = 10,
    miss_rate: float = 0.02,
) -> DataFrame:
    """Find pairs of customers who buy similar sets of stock codes; see :func:`similar_sets`."""
    purchases = with_customer_key(lines).select(
        F.col("customer_id").alias("owner"), F.col("stockcode").alias("element")
    )
    pairs = similar_sets(purchases, min_similarity, min_codes, miss_rate)
    return pairs.toDF("customer_a", "customer_b", "shared_codes", "similarity")


def similar_sets(
    members: DataFrame,
    min_similarity: float,
    min_size: int = 1,
    miss_rate: float = 0.02,
    part_size: int = 4096,
) -> DataFrame:
    """Find pairs of owners whose sets have a Jaccard similarity of at least ``min_similarity``.

    ``members`` has an ``owner`` and an ``element`` per row. Each result row has ``left < right``,
    with the exact ``shared`` count and ``similarity``. The false negative rate is ``miss_rate`` at
    the threshold, much lower for more similar pairs, and zero for identical sets.
    """
    hashed = drop_nulls(members, "owner", "element").withColumn(
        "element", F.xxhash64("element")
    )
    estimates = hashed.groupBy("owner").agg(
        F.approx_count_distinct("element", 0.2).alias("size")
    )
    parts = Dimension.of(
        collect_in_parts(hashed, "owner", "element", estimates, part_size)
    )
    # Deduplicate identical sets by 128-bit fingerprint and compare one representative of each.
    halves = [
        F.bit_xor(F.xxhash64(F.lit(n), "elements")).alias(f"half{n}") for n in (0, 1)
    ]
    owners = checkpoint(
        parts.rows.groupBy("owner")
        .agg(
            F.sum(F.size("elements")).alias("size"),
            F.struct(*halves).alias("fingerprint"),
        )
        .filter(F.col("size") >= min_size)
    )
    by_fingerprint = owners.groupBy("fingerprint", "size")
    sets = Dimension.of(
        by_fingerprint.agg(F.min("owner").alias("owner"), F.count("*").alias("copies")),
        copied=F.count_if(F.col("copies") > 1),
    )
    bands, hashes = choose_lsh_bands(sets.count, min_similarity, miss_rate)
    deduped = sets.select("owner", "size").join_onto(parts.rows, "owner")
    buckets = _lsh_buckets(
        checkpoint(_minhash_signatures(deduped, bands * hashes)), bands, hashes
    )
    matches = _verified(
        checkpoint(_candidate_pairs(buckets, min_similarity)), parts, min_similarity
    )
    return (
        _expand_to_owner_pairs(matches, sets, owners)
        if sets.figures["copied"]
        else matches
    )


def choose_lsh_bands(
    num_sets: int, min_similarity: float, miss_rate: float
) -> tuple[int, int]:
    """Return the number of LSH bands and the number of hashes per band.

    Longer bands produce fewer false positives, but more bands are needed. Adding one hash per
    tenfold increase in the number of sets roughly balances these two costs.
    """
    hashes_per_band = max(2, math.ceil(math.log10(max(num_sets, 1))))
    match_prob = min_similarity**hashes_per_band
    bands = (
        1
        if match_prob >= 1
        else math.ceil(math.log(miss_rate) / math.log(1 - match_prob))
    )
    return bands, hashes_per_band


def _minhash_signatures(parts: DataFrame, length: int) -> DataFrame:
    """Compute a MinHash signature of ``length`` hashes for each set, merged across its parts."""
    odd_factors = (
        np.random.default_rng(0).integers(2**64, size=length, dtype=np.uint64) | 1
    )

    @F.arrow_udf("array<int>")
    def minhash_udf(sets: pa.Array) -> pa.Array:
        elements = sets.flatten().to_numpy().view(np.uint64)
        offsets = sets.offsets.to_numpy()[:-1] - sets.offsets[0].as_py()
        minima = [
            np.minimum.reduceat(elements * factor, offsets) >> 33
            for factor in odd_factors
        ]
        values = np.stack(minima, axis=1).astype(np.int32).ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(sets) + 1, dtype=np.int32) * length, values
        )

    signatures = parts.select(
        "owner", "size", "parts", minhash_udf("elements").alias("signature")
    )
    sorted_hashes = F.sort_array(F.collect_list(F.struct("place", "value")))
    merged = (
        signatures.filter(F.col("parts") > 1)
        .select(
            "owner", "size", F.posexplode_outer("signature").alias("place", "value")
        )
        .groupBy("owner", "size", "place")
        .agg(F.min("value").alias("value"))
        .groupBy("owner", "size")
        .agg(sorted_hashes["value"].alias("signature"))
    )
    return signatures.filter(F.col("parts") == 1).drop("parts").unionByName(merged)


def _lsh_buckets(signatures: DataFrame, bands: int, hashes_per_band: int) -> DataFrame:
    band_starts = F.lit([1 + band * hashes_per_band for band in range(bands)])
    bucket = F.xxhash64("start", F.slice("signature", "start", hashes_per_band)).alias(
        "bucket"
    )
    return signatures.withColumn("start", F.explode(band_starts)).select(
        "owner", "size", bucket
    )


def _candidate_pairs(
    buckets: DataFrame, min_similarity: float, tile_size: int = 256
) -> DataFrame:
    """Return distinct pairs that share an LSH bucket and pass the set size filter."""
    size_cols = ("left_size", "right_size")
    return (
        tiled_pairs(buckets, "bucket", "owner", tile_size)
        .filter(F.least(*size_cols) + 1 > F.greatest(*size_cols) * min_similarity)
        .select(
            "left", "right", (F.col("left_size") + F.col("right_size")).alias("sizes")
        )
        .distinct()
    )


def _verified(
    candidates: DataFrame, parts: Dimension, min_similarity: float
) -> DataFrame:
    part_pairs = candidates
    for side in ("left", "right"):
        columns = {f"{side}_{name}": name for name in ("parts", "part", "elements")}
        part_pairs = parts.select(**{side: "owner"}, **columns).join_onto(
            part_pairs, side
        )
    offset = (F.col("left_part") - F.col("right_part")) % F.least(
        "left_parts", "right_parts"
    )
    union_size = F.col("sizes") - F.col("shared")
    return (
        part_pairs.filter(offset == 0)
        .groupBy(*candidates.columns)
        .agg(
            F.sum(F.size(F.array_intersect("left_elements", "right_elements"))).alias(
                "shared"
            )
        )
        .filter(ratio_at_least("shared", union_size, min_similarity))
        .select(
            "left",
            "right",
            "shared",
            (F.col("shared") / union_size).alias("similarity"),
        )
    )


def _expand_to_owner_pairs(
    matches: DataFrame, sets: Dimension, owners: DataFrame
) -> DataFrame:
    """Expand matches between distinct sets to owner pairs, including owners of identical sets."""
    self_matches = sets.rows.filter(F.col("copies") > 1).select(
        F.col("owner").alias("left"),
        F.col("owner").alias("right"),
        F.col("size").alias("shared"),
        F.lit(1.0).alias("similarity"),
    )
    canonical = sets.select("fingerprint", "size", stand_in="owner")
    owner_mapping = canonical.join_onto(owners, ["fingerprint", "size"]).select(
        "stand_in", "owner"
    )
    owner_mapping = checkpoint(owner_mapping)
    pairs = matches.unionByName(self_matches)
    for side in ("left", "right"):
        pairs = lookup(owner_mapping.toDF(side, f"{side}_owner"), pairs, side)
    id_cols = ("left_owner", "right_owner")
    is_unique = (F.col("left") != F.col("right")) | (
        F.col("left_owner") < F.col("right_owner")
    )
    return pairs.filter(is_unique).select(
        F.least(*id_cols).alias("left"),
        F.greatest(*id_cols).alias("right"),
        "shared",
        "similarity",
    )
