"""Exact k-means over short vectors, packed as bit planes.

Components become integers. Bit ``i`` of all 64 components of a vector makes one 64-bit
word, its plane ``i``. The dot product of two vectors is then a weighted count of the bits
that their planes share, which is exact and takes a few word operations per plane pair.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.llm.frames import add_columns, stored
from attrition.sources.tables import read_table

#: Components of a vector; one plane of them fills a 64-bit word.
WIDTH = 64
SCALE = 64
#: Scaled components stop here, so that squared distances fit 64 bits.
LARGEST = (1 << 27) - 1
_LONGEST = (1 << 63) - 1


def pack(values: np.ndarray) -> np.ndarray:
    """The bit planes of integer vectors, lowest bit first; the last plane holds the signs.

    ``values`` has one vector a row. All rows get as many planes as the widest needs.
    """
    planes = int(np.max(np.where(values < 0, ~values, values), initial=0)).bit_length() + 1
    bits = (values[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def plane_weights(planes: int) -> np.ndarray:
    """What a bit of each plane is worth in two's complement."""
    weights = 1 << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def unpack(planes: np.ndarray) -> np.ndarray:
    """The integer vectors of ``planes``."""
    bits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8), axis=1, bitorder="little")
    bits = bits.reshape(len(planes), planes.shape[1], WIDTH)
    return np.einsum("vpc,p->vc", bits, plane_weights(planes.shape[1]))


def dots(planes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Dot products of packed vectors with one packed vector, or row by row with as many."""
    out = np.zeros(len(planes), dtype=np.int64)
    for i, v in enumerate(plane_weights(planes.shape[1]).tolist()):
        for j, w in enumerate(plane_weights(other.shape[-1]).tolist()):
            out += v * w * np.bitwise_count(planes[:, i] & other[..., j]).astype(np.int64)
    return out


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each vector's nearest centroid; the first of equals wins."""
    packed = pack(centroids)
    apart = np.stack([dots(c[None], c[None]) - 2 * dots(planes, c) for c in packed], axis=1)
    best = apart.argmin(axis=1)
    return best, apart[np.arange(len(planes)), best] + dots(planes, planes)


def _vectors(column: pa.Array) -> np.ndarray:
    lists = column.flatten().to_numpy(zero_copy_only=False)
    return lists.reshape(len(column), -1)


def _planes(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows with the same number of planes, with their positions in ``column``."""
    counts = column.value_lengths().to_numpy(zero_copy_only=False)
    return [(rows, _vectors(column.take(pa.array(rows))).view("<u8"))
            for n in np.unique(counts) for rows in [np.flatnonzero(counts == n)]]


def pack_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Keep rows whose ``column`` has 64 finite components; add ``planes``, their packed integers.

    A component x becomes floor(64 x), at most 2**27 - 1 away from -0.5 on either side.
    ``column`` goes, the others stay; one named ``planes`` is replaced.
    """
    value = F.col(column)
    whole = ((F.size(value) == WIDTH)
             & F.forall(value, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))))

    def compute(batch):
        x = np.floor(SCALE * _vectors(batch.column(column)).astype(np.float64)) if batch.num_rows else np.zeros((0, WIDTH))
        planes = pack(np.clip(x, -LARGEST - 1, LARGEST).astype(np.int64)).view(np.int64)
        ends = np.arange(0, planes.size + 1, planes.shape[1], dtype=np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(planes.reshape(-1)))]

    return add_columns(vectors.where(whole), [("planes", T.ArrayType(T.LongType()))], compute).drop(column)


def first_centroids(packed: DataFrame, key: str, count: int, seed: int) -> np.ndarray:
    """``count`` vectors in the order of the SHA-256 of ``seed:key``; fewer if there are fewer rows."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    rows = packed.select(order.alias("order"), "planes").orderBy("order", "planes").limit(count).collect()
    return np.array([unpack(np.array([r.planes], dtype=np.int64))[0] for r in rows], dtype=np.int64).reshape(-1, WIDTH)


def moved_centroids(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's vectors' componentwise floor of the mean; one without vectors stays."""

    def sums(batches):
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            for _, planes in _planes(batch.column("planes")):
                best, _ = nearest(planes, centroids)
                values = unpack(planes)
                for c in np.unique(best):
                    total[c] += values[best == c].sum(axis=0)
                    count[c] += (best == c).sum()
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, WIDTH)), pa.array(np.tile(np.arange(WIDTH), len(used))),
             pa.array(total[used].reshape(-1)), pa.array(np.repeat(count[used], WIDTH))],
            names=["centroid", "place", "total", "n"])

    parts = packed.select("planes").mapInArrow(sums, "centroid long, place long, total long, n long")
    whole = F.sum(F.col("total").cast("decimal(38,0)"))
    moved = centroids.copy()
    for r in parts.groupBy("centroid", "place").agg(whole.alias("total"), F.sum("n").alias("n")).collect():
        moved[r.centroid, r.place] = int(r.total) // r.n
    return moved


def cluster_vectors(packed: DataFrame, centroids: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Move ``centroids`` ``rounds`` times; then add ``cluster`` and ``distance`` (squared) to every row.

    ``packed`` comes from :func:`pack_vectors` and is read once a round. Only the centroids
    and their sums pass through the driver. Repeated rows count as often as they occur. Other
    columns stay; those with a new column's name are replaced.
    """
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(packed, centroids)

    def compute(batch):
        cluster, distance = np.zeros((2, batch.num_rows), dtype=np.int64)
        for rows, planes in _planes(batch.column("planes")):
            cluster[rows], distance[rows] = nearest(planes, centroids)
        return [pa.array(cluster.astype(np.int32)), pa.array(distance)]

    fields = [("cluster", T.IntegerType()), ("distance", T.LongType())]
    return add_columns(packed, fields, compute), centroids


def _digest(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 clusters of ``embeddings`` after three rounds, with their spread and centroids' digests.

    A stable partition of a corpus by topic, to balance or sample it. Vectors that are not
    64 finite numbers are left out.
    """
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    packed = stored(pack_vectors(vectors), "packed-vectors")
    found, centroids = cluster_vectors(packed, first_centroids(packed, "vec_id", 16, seed=1), rounds=3)
    found = stored(found.drop("planes"), "clustered-vectors")
    # One row for each of at most 16 clusters.
    spread = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()
    total = sum(int(d) for _, d in spread)
    about = spark.createDataFrame(
        [(c, min(int(d), _LONGEST), min(total, _LONGEST), _digest(centroids[c])) for c, d in spread],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
