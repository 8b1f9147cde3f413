"""Near-duplicate embeddings with randomised-rotation binary codes.

Each unit vector is rotated at random and stored as one sign bit per dimension
with a correction factor.  A code gives an unbiased estimate of the inner
product with another vector and a bound on its error; only pairs that the bound
cannot rule out are computed exactly.  Random hyperplanes deal the vectors into
buckets of similar ones, in enough tables to find nearly every pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotspark.llm.common import connected_components, read_table, stored

MIN_COSINE = 0.9
#: Vectors that a bucket holds on average, and at most in one comparison.
BUCKET_ROWS = 256
BLOCK_ROWS = 1_024
#: Share of the pairs at the threshold itself that the tables find; closer pairs are found more often.
RECALL = 0.98
#: Width of the estimate's error bound, in units of its standard error.
CONFIDENCE = 4.0


def _tables(rows: int, min_cosine: float) -> tuple[int, int]:
    """Number of tables, and hyperplanes for each."""
    planes = max(0, math.ceil(math.log2(max(1, rows) / BUCKET_ROWS)))
    together = (1 - math.acos(min_cosine) / math.pi) ** planes
    return (1 if planes == 0 else math.ceil(math.log(1 - RECALL) / math.log(1 - together))), planes


def _rotation(dims: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))[0]


def _bucket_keys(units: np.ndarray, tables: int, planes: int) -> np.ndarray:
    """Bucket of every vector in every table (rows x tables)."""
    normals = np.random.default_rng(units.shape[1] + 1).normal(size=(units.shape[1], tables * planes))
    sides = (units @ normals > 0).reshape(len(units), tables, planes)
    return sides @ (1 << np.arange(planes, dtype=np.int64))


def _unit(values: np.ndarray) -> np.ndarray:
    """Unit vectors; scaled by the largest component first, so that no square over- or underflows."""
    scaled = values / np.abs(values).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _encode(vectors: DataFrame, tables: int, planes: int) -> DataFrame:
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import xxhash

        for batch in batches:
            arrays = [None if v is None else np.asarray(v, np.float64) for v in batch["embedding"]]
            usable = np.array([v is not None and len(v) > 0 and bool(np.isfinite(v).all()) and bool(v.any()) for v in arrays], bool)
            batch, arrays = batch[usable], [v for v, ok in zip(arrays, usable) if ok]
            dims = np.array([len(v) for v in arrays], np.int64)
            for size in np.unique(dims):
                units = _unit(np.stack([v for v in arrays if len(v) == size]))
                turned = units @ _rotation(size)
                yield pd.DataFrame({
                    "vec_id": batch["vec_id"].to_numpy()[dims == size],
                    "dims": size,
                    "digest": [xxhash.xxh3_128_hexdigest(u.tobytes()) for u in units],
                    "unit": [u.tobytes() for u in units],
                    "code": [c.tobytes() for c in np.packbits(turned > 0, axis=1)],
                    "factor": np.abs(turned).sum(axis=1) / math.sqrt(size),
                    "buckets": list(_bucket_keys(units, tables, planes)),
                })

    return vectors.mapInPandas(encode, "vec_id long, dims long, digest string, unit binary, code binary, factor double, buckets array<long>")


def _possible(codes: np.ndarray, factors: np.ndarray, turned: np.ndarray, min_cosine: float) -> np.ndarray:
    """Pairs (code, rotated vector) whose inner product may reach ``min_cosine``."""
    dims = turned.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dims).astype(np.float32) * 2 - 1
    estimate = (signs @ turned.T.astype(np.float32)) / (math.sqrt(dims) * factors[:, None])
    spread = np.sqrt(np.maximum(0, 1 - factors**2) / max(1, dims - 1)) / factors
    return estimate + CONFIDENCE * spread[:, None] + 1e-5 >= min_cosine


def _local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each position over the given links."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, left, least)
        np.minimum.at(root, right, least)
        root = root[root]
        if (root == before).all():
            return root


def _linker(tables: int, planes: int, min_cosine: float):
    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id", ignore_index=True)
        table, dims = int(group["table"][0]), int(group["dims"][0])
        units = np.frombuffer(b"".join(group["unit"]), np.float64).reshape(-1, dims)
        codes = np.frombuffer(b"".join(group["code"]), np.uint8).reshape(len(group), -1)
        factors, blocks, copies = (group[c].to_numpy() for c in ("factor", "block", "copies"))
        one, other = np.flatnonzero(blocks == group["low"][0]), np.flatnonzero(blocks == group["high"][0])
        possible = _possible(codes[one], factors[one], units[other] @ _rotation(dims), min_cosine)
        rows, columns = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
        exact = (units[one[rows]] @ units[other[columns]].T >= min_cosine) & possible[np.ix_(rows, columns)]
        a, b = np.nonzero(exact)
        a, b = one[rows[a]], other[columns[b]]
        if group["low"][0] == group["high"][0]:
            # The bound is not symmetric: a pair counts if either direction lets it pass.
            pairs = np.unique(np.minimum(a, b) * len(group) + np.maximum(a, b))
            a, b = pairs // len(group), pairs % len(group)
            a, b = a[a != b], b[a != b]
        # A pair counts in the first table that brings it together.
        keys = _bucket_keys(units, tables, planes)[:, :table]
        new = np.ones(len(a), bool)
        for column in keys.T:
            new &= column[a] != column[b]
        links = np.bincount(a[new], copies[b[new]], len(group)) + np.bincount(b[new], copies[a[new]], len(group))
        roots = _local_roots(len(group), a, b)
        found = pd.DataFrame({"vec_id": group["vec_id"], "links": links.astype(np.int64), "root": group["vec_id"].to_numpy()[roots]})
        return found[(found["links"] > 0) | (found["root"] != found["vec_id"])]

    return link


def vector_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept), one per row of ``vectors`` (vec_id, embedding).

    Two vectors link when their cosine, in double precision, is at least
    ``min_cosine``; ``n_links`` counts the vectors linked directly, ``component_id``
    is the smallest vec_id reachable by links and ``kept`` marks it.  Vectors
    that are NULL, empty, zero or hold NULL or non-finite components link with
    nothing, nor do vectors of different length; rows without a vec_id are left
    out.  No pair under the threshold is linked; about 2% of the pairs exactly at it can be missed.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null")
    tables, planes = _tables(vectors.count(), min_cosine)
    encoded = stored(_encode(vectors, tables, planes), "vector-codes")
    classes = stored(encoded.groupBy("digest").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vector-classes")
    members = stored(encoded.select("vec_id", "digest").join(classes, "digest").select("vec_id", "first", "copies"), "vector-copies")
    single = encoded.join(members.where("vec_id = first").select("vec_id", "copies"), "vec_id")
    dealt = single.select("*", F.posexplode("buckets").alias("table", "bucket")).drop("buckets", "digest")
    key = ["dims", "table", "bucket"]
    sizes = dealt.groupBy(key).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    # A large bucket is cut into blocks, and every pair of blocks is a group of its own.
    blocks = dealt.join(sizes, key).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    paired = (
        blocks.withColumn("peer", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "peer"))
        .withColumn("high", F.greatest("block", "peer"))
        .drop("blocks", "peer")
    )
    found = stored(
        paired.groupBy(*key, "low", "high").applyInPandas(_linker(tables, planes, min_cosine), "vec_id long, links long, root long"),
        "vector-links",
    )
    counts = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    edges = found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))
    roots = connected_components(edges.union(members.select("vec_id", "first")))
    return (
        vectors.select("vec_id")
        .join(members.join(counts, "first", "left").select("vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "vec_id", "left")
        .join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-duplicates among all embeddings."""
    return vector_duplicates(read_table(spark, folder, "embeddings"))
