"""Whitening of embedding vectors: uncorrelated components of unit variance.

The covariance matrix is never formed, as squaring loses half of the digits.
Blocks of centred vectors are reduced to triangles by QR, and the triangles in
a tree to one. Householder reflections make it bidiagonal; the dqds transform
finds its singular values to high relative accuracy, and twisted factorisations
the directions that belong to them. What reaches one machine depends on the
number of dimensions alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrack.llm.stored import Steps

COMPONENTS = 32
STEPS_PER_UNIT = 64  # grid on which entries are read, so that sums are exact
OFFSET = 1_000_000
FAN_IN = 16  # triangles reduced together
EPS = np.finfo(float).eps
CLUSTER_GAP = 1e-3  # relative; directions of closer values are made orthogonal explicitly


class Whitening(NamedTuple):
    """``n`` vectors with sums ``total``; ``directions`` has a component in each column."""

    n: int
    total: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    trace: float


def usable(vector: Column) -> Column:
    """Neither NULL nor empty, and without NULL or non-finite entries."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def grid(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS_PER_UNIT * entries).astype(np.int64).reshape(-1, size) + OFFSET


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, V) with ``matrix = U B V'`` for an orthogonal U."""
    a = matrix.copy()
    size = len(a)
    right = np.eye(size)

    def reflection(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(size):
        v = reflection(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < size:
            v = reflection(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def dqds(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first."""
    found: list[float] = []
    blocks = [(list(diagonal ** 2), list(upper ** 2), 0.0)]
    while blocks:
        q, e, shift = blocks.pop()
        while q:
            if len(q) == 1 or e[-1] <= (EPS * EPS) * (shift + q[-1]):
                found.append(shift + q.pop())
                if e:
                    e.pop()
                continue
            cut = next((i for i in range(len(e) - 1) if e[i] <= EPS * EPS * min(q[i], q[i + 1])), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], shift))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            # The smaller root of the last two rows is near the least value, but may exceed it.
            half = (q[-2] + e[-1] + q[-1]) / 2
            root = q[-2] * q[-1] / (half + np.sqrt(max(half * half - q[-2] * q[-1], 0.0))) if half else 0.0
            for step in (root * (1 - 1e-8), root / 2, root / 16, 0.0):
                new_q, new_e, d = [], [], q[0] - step
                for i, low in enumerate(e):
                    if d < 0:
                        break
                    top = d + low
                    ratio = q[i + 1] / top if top else 0.0
                    new_q.append(top)
                    new_e.append(low * ratio)
                    d = d * ratio - step
                if d >= 0:
                    q, e, shift = [*new_q, d], new_e, shift + step
                    break
    return np.sort(np.array(found))[::-1]


def twisted_vector(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """Right singular vector of a bidiagonal matrix for a squared singular value.

    ``B'B - value`` is factorised from the top and from the bottom; the two meet
    at the row with the least remainder, from which the vector follows by
    multiplications alone.
    """
    size = len(diagonal)
    tiny = EPS * EPS * max((diagonal ** 2).max(), 1e-300)
    lower = upper / np.where(diagonal[:-1] == 0, np.sqrt(tiny), diagonal[:-1])
    top, bottom = np.empty(size), np.empty(size)  # remainders of each row from either side
    down, up = np.zeros(size), np.zeros(size)
    top[0], bottom[-1] = -value, diagonal[-1] ** 2 - value
    for i in range(size - 1):
        down[i] = diagonal[i] * upper[i] / (top[i] + diagonal[i] ** 2 or tiny)
        top[i + 1] = down[i] * lower[i] * top[i] - value
    for i in range(size - 2, -1, -1):
        share = diagonal[i] / (upper[i] ** 2 + bottom[i + 1] or tiny)
        up[i] = upper[i] * share
        bottom[i] = bottom[i + 1] * share * diagonal[i] - value
    twist = int(np.argmin(np.abs(top + bottom + value)))
    z = np.zeros(size)
    z[twist] = 1
    for i in range(twist - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist, size - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def polished(matrix: np.ndarray, values: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Orthonormal directions, also where values are so close that theirs mix.

    Members of a cluster are refined by inverse iteration on ``matrix'matrix``,
    each kept orthogonal to those before it.
    """
    gram = matrix.T @ matrix
    out = found.copy()
    begin = 0
    for i in range(1, len(values) + 1):
        if i < len(values) and values[i - 1] - values[i] <= CLUSTER_GAP * values[i - 1]:
            continue
        if i - begin > 1:
            nudge = gram - (values[begin] * (1 + 8 * EPS)) * np.eye(len(gram))
            space = np.random.default_rng(begin).standard_normal((len(gram), i - begin))
            space[:, 0] = found[:, begin]
            for _ in range(4):
                space = np.linalg.solve(nudge, space)
                space -= out[:, :begin] @ (out[:, :begin].T @ space)
                space = np.linalg.qr(space)[0]
            # Within the common space, the directions are those that decorrelate it.
            small = np.linalg.qr(matrix @ space, mode="r")
            d, u, right = bidiagonal(small)
            turned = [twisted_vector(d, u, x) for x in dqds(d, u)]
            out[:, begin:i] = space @ np.linalg.qr(right @ np.array(turned).T)[0]
        begin = i
    return out


def fit_whitening(vectors: DataFrame, vector: str, size: int, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all rows, whose vectors are usable and of one ``size``. None if there is no row.

    Components without any variance cannot be scaled and are left out.
    """
    steps = Steps(vectors.sparkSession)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(size, np.int64)
        for batch in batches:
            x = grid(batch.column(0), size)
            n, total = n + len(x), total + x.sum(axis=0)
        yield pa.RecordBatch.from_pydict({"at": np.arange(-1, size), "total": np.concatenate(([n], total))})

    sums = dict(vectors.select(vector).mapInArrow(add_up, "at bigint, total bigint").groupBy("at").agg(F.sum("total")).collect())
    n = sums.get(-1, 0)
    if not n:
        return None
    total = np.array([sums[i] for i in range(size)], np.int64)

    def triangle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, size))
        for batch in batches:
            for low in range(0, len(batch), 4096):
                x = grid(batch.column(0).slice(low, 4096), size)
                r = np.linalg.qr(np.concatenate((r, (n * x - total) / n)), mode="r")
        if len(r):
            yield pa.RecordBatch.from_pydict({"part": np.random.default_rng().integers(0, 1 << 62, 1), "r": [r.tobytes()]})

    def join_triangles(group: pa.Table) -> pa.Table:
        r = np.zeros((0, size))
        for x in group["r"]:
            r = np.linalg.qr(np.concatenate((r, np.frombuffer(x.as_py()).reshape(-1, size))), mode="r")
        return pa.table({"part": group["part"][:1], "r": [r.tobytes()]})

    parts = steps.store(vectors.select(vector).mapInArrow(triangle, "part bigint, r binary"), "triangles-0")
    level = 0
    while (left := parts.count()) > FAN_IN:
        level += 1
        groups = parts.groupBy(F.pmod(F.hash("part", F.lit(level)), F.lit(left // FAN_IN + 1)))
        parts = steps.store(groups.applyInArrow(join_triangles, "part bigint, r binary"), f"triangles-{level}")
    r = np.linalg.qr(np.concatenate([np.zeros((size, size)), *(np.frombuffer(x.r).reshape(-1, size) for x in parts.collect())]), mode="r")
    steps.drop(*steps.paths)
    scale = np.abs(r).max() or 1.0
    diagonal, upper, right = bidiagonal(r / scale)
    squares = dqds(diagonal, upper)
    kept = squares[:components]
    kept = kept[kept > (size * EPS) ** 2 * kept[0]] if kept[0] > 0 else kept[:0]
    found = np.array([right @ twisted_vector(diagonal, upper, x) for x in kept]).reshape(-1, size).T
    return Whitening(n, total, kept * scale ** 2 / n, polished(r / scale, kept, found), float(squares.sum() * scale ** 2 / n))


def whitened(vector: Column, model: Whitening) -> Column:
    """Struct of ``values``, one a component, and ``deviation``: the squared distance to the mean, times n squared.

    The deviation is exact while it is below 2**63.
    """

    @F.arrow_udf("deviation bigint, values array<double>")
    def project(column: pa.Array) -> pa.Array:
        away = model.n * grid(column, len(model.total)) - model.total
        values = (away / model.n) @ model.directions / np.sqrt(model.variances)
        ends = np.arange(len(away) + 1, dtype=np.int32) * len(model.variances)
        return pa.StructArray.from_arrays([pa.array((away * away).sum(axis=1)), pa.ListArray.from_arrays(pa.array(ends), values.ravel())],
                                          ["deviation", "values"])

    return project(vector)


def identity_error(rows: DataFrame, values: Column) -> float:
    """Largest absolute difference between the covariance of the values and the identity matrix."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(len(batch), -1)
            x = np.concatenate((np.ones((len(x), 1)), x), axis=1)
            total = total + x.T @ x
        if np.ndim(total):
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_pydict({"i": i, "j": j, "x": total.ravel()})

    sums = rows.select(values.alias("v")).mapInArrow(products, "i bigint, j bigint, x double").groupBy("i", "j").agg(F.sum("x").alias("x")).collect()
    size = max(r.i for r in sums) + 1
    total = np.zeros((size, size))
    for r in sums:
        total[r.i, r.j] = r.x
    total /= total[0, 0]
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(size - 1)).max(initial=0))


def whiten(vectors: DataFrame, key: str, vector: str, components: int = COMPONENTS) -> DataFrame:
    """``key, component, n, deviation, whitened, explained, identity_error`` of every vector and component.

    Left out are vectors that are NULL, empty or hold NULL or non-finite
    entries, and those of another length than most (ties: the shorter). Rows
    that repeat a key count and return each. Vectors that are all the same have
    no component, so nothing is returned.
    """
    rows = vectors.where(usable(F.col(vector))).select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    columns = [F.col("key").alias(key), (F.col("place") + 1).alias("component")]
    model = None
    if sizes:
        rows = rows.where(F.size("vector") == sizes["size"])
        model = fit_whitening(rows, "vector", sizes["size"], components)
    if model is None or not len(model.variances):
        empty = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
        return vectors.select(key).join(vectors.sparkSession.createDataFrame([], empty)).limit(0)
    done = Steps(vectors.sparkSession).store(rows.select("key", whitened(F.col("vector"), model).alias("w")), "whitened")
    explained = F.array(*(F.lit(float(x / model.trace)) for x in model.variances))
    return (done.select("key", "w.deviation", F.posexplode("w.values").alias("place", "whitened"))
            .select(*columns, F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"),
                    F.lit(identity_error(done, F.col("w.values"))).alias("identity_error")))


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of all embeddings of a folder."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
