"""Whiten embeddings: centre them, turn them to their main directions and give each direction unit variance.

The covariance matrix is never formed, since squaring halves the digits of the
small directions. Each block of centred vectors is reduced to a triangle by a
QR factorisation, and triangles are stacked and reduced again until one is left.
That triangle has the singular values of all vectors. Householder reflections
make it bidiagonal, differential quotient-difference steps find its singular
values, and twisted factorisations their directions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.tables import stored
from cartwise.session import ensure_checkpoint_dir

#: Triangles that one task stacks and reduces.
STACKED = 32

#: Vectors that are centred and reduced at once.
BLOCK_ROWS = 4096


@dataclass
class Whitening:
    """What was learned from ``n`` vectors: per-dimension sums, and main directions by falling variance.

    ``directions`` has one unit vector a row; ``variances`` are those along the
    directions, and ``total_variance`` is that of all dimensions together.
    """

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right-hand basis V of B = U' A V, by Householder reflections from both sides."""
    a, d = np.array(matrix, float), matrix.shape[1]
    basis = np.eye(d)

    def mirror(x: np.ndarray) -> np.ndarray | None:
        """Unit normal of the reflection that turns x towards its first axis."""
        size = np.linalg.norm(x)
        if size == 0:
            return None
        x = x / size
        x[0] += np.copysign(1.0, x[0])
        return x / np.linalg.norm(x)

    for k in range(d):
        if (v := mirror(a[k:, k])) is not None:
            a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < d - 2 and (v := mirror(a[k, k + 1 :])) is not None:
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            basis[:, k + 1 :] -= 2 * np.outer(basis[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), basis


def _qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One differential qd step, or None if ``shift`` is above the smallest eigenvalue."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), q[0] - shift
    for k in range(len(e)):
        if d < 0:
            return None
        new_q[k] = d + e[k]
        if new_q[k] == 0:
            new_e[k], d = 0.0, q[k + 1] - shift
            continue
        ratio = q[k + 1] / new_q[k]
        new_e[k] = e[k] * ratio
        d = d * ratio - shift
    new_q[-1] = d
    return None if d < 0 else (new_q, new_e)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, falling, by dqds with safe shifts."""
    found, parts = [], [(np.square(diagonal), np.square(above), 0.0)]
    while parts:
        q, e, shifted = parts.pop()
        while len(q) > 1:
            small = np.flatnonzero(e <= np.finfo(float).eps ** 2 * (np.minimum(q[:-1], q[1:]) + shifted))
            if len(small):
                cut = small[-1] + 1
                parts.append((q[:cut], e[: cut - 1], shifted))
                q, e = q[cut:], e[cut:]
                continue
            # The last 2 x 2 block foretells the smallest value; too large a shift is taken back.
            a, b, c = q[-2] + e[-1], q[-1], q[-1] * e[-1]
            low = (a + b) / 2 - np.hypot((a - b) / 2, np.sqrt(c))
            shift, step = max(low, 0.0) * (1 - 1e-10), None
            while (step := _qd_step(q, e, shift)) is None:
                shift = shift / 4 if shift > np.finfo(float).eps * (shifted + q.min()) else 0.0
            q, e = step
            shifted += shift
        found.append(q[0] + shifted)
    return np.sort(np.array(found))[::-1]


def _twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float, known: list[np.ndarray]) -> np.ndarray:
    """Eigenvector of B'B for ``value``, at right angles to the ``known`` ones of nearly the same value.

    B'B less the value is factored from the top and from the bottom. The two
    meet where the remainder is smallest, and the vector grows from there.
    """
    main = np.square(diagonal) + np.r_[0.0, np.square(above)]
    side, n = diagonal[:-1] * above, len(diagonal)
    tiny = np.finfo(float).eps * (abs(value) + main.max()) + np.finfo(float).tiny
    down, up = main - value, main - value
    for k in range(1, n):
        down[k] -= side[k - 1] ** 2 / (down[k - 1] if abs(down[k - 1]) > tiny else tiny)
    for k in range(n - 2, -1, -1):
        up[k] -= side[k] ** 2 / (up[k + 1] if abs(up[k + 1]) > tiny else tiny)
    down, up = (np.where(np.abs(x) > tiny, x, tiny) for x in (down, up))
    best = None
    for twist in np.argsort(np.abs(down + up - (main - value)), kind="stable"):
        x = np.zeros(n)
        x[twist] = 1.0
        for k in range(twist - 1, -1, -1):
            x[k] = -side[k] * x[k + 1] / down[k]
        for k in range(twist + 1, n):
            x[k] = -side[k - 1] * x[k - 1] / up[k]
        x /= np.linalg.norm(x)
        for _ in range(2):
            for other in known:
                x -= (x @ other) * other
        if best is None or np.linalg.norm(x) > np.linalg.norm(best):
            best = x
        if not known or np.linalg.norm(best) > 0.5:
            break
    return best / np.linalg.norm(best)


def main_directions(triangle: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k right singular vectors of a matrix with the largest singular values, and the squares of all of these."""
    scale = np.abs(triangle).max() or 1.0
    diagonal, above, basis = bidiagonal(triangle / scale)
    squares = squared_singular_values(diagonal, above)
    found: list[np.ndarray] = []
    for j, value in enumerate(squares[:k]):
        close = [x for x, other in zip(found, squares) if other - value <= 1e-3 * squares[0]]
        found.append(_twisted_vector(diagonal, above, value, close))
    return np.array([basis @ x for x in found]).reshape(len(found), len(diagonal)), squares * scale**2


def usable_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is there and holds neither NULL nor infinite or undefined numbers."""
    whole = F.forall(column, lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf"))))
    return embeddings.where(F.coalesce(whole, F.lit(False)))


def in_steps(column: str = "embedding", steps: int = 256) -> Column:
    """A vector in whole steps of 1/``steps``, rounded down: sums are exact, and equal vectors are found as such."""
    return F.transform(column, lambda c: F.floor(c.cast("double") * steps))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of a batch as rows; those with fewer than ``width`` numbers end in zeros."""
    values, lengths = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy()
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _centred(vectors: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Vectors less their mean, rounded once: products and differences are whole numbers."""
    sums = np.array(sums, object)
    exact = max(map(abs, sums), default=0) + n * int(np.abs(vectors).max(initial=0)) < 1 << 63
    if not exact:
        vectors = vectors.astype(object)
    return (n * vectors - (sums.astype(np.int64) if exact else sums)).astype(float) / n


def _sums(vectors: DataFrame, of_block, kind: str) -> list:
    """Sum over all vectors of what ``of_block`` returns for a block of them, one number a place."""

    def add(batches):
        total = None
        for batch in batches:
            part = of_block(batch["x"])
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": [total.tolist()]})

    places = vectors.select("x").mapInArrow(add, f"part array<{kind}>").select(F.posexplode("part"))
    total = F.sum(F.col("col").cast("decimal(38,0)") if kind == "long" else F.col("col"))
    return [row[1] for row in places.groupBy("pos").agg(total).orderBy("pos").collect()]


def _triangle(blocks) -> np.ndarray | None:
    """Triangle R of the QR factorisation of all blocks, one under the other."""
    triangle = None
    for block in blocks:
        if triangle is not None:
            block = np.vstack([triangle, block])
        triangle = np.linalg.qr(block, mode="r")
    return triangle


def fit_whitening(vectors: DataFrame, k: int) -> Whitening:
    """Learn up to ``k`` main directions from the distinct vectors in ``x``, whole numbers as :func:`in_steps` makes them.

    Shorter vectors count as ending in zeros. There are fewer directions if the
    vectors do not vary in more, and none without vectors. What reaches the
    driver has the size of one covariance matrix, whatever the number of vectors.
    """
    width = vectors.agg(F.max(F.size("x"))).first()[0] or 0
    n = vectors.count()
    if not width:
        return Whitening(n, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    sums = [int(x) for x in _sums(vectors, lambda x: _matrix(x, width).sum(axis=0), "long")]

    def reduce_vectors(batches):
        from pyspark import TaskContext

        blocks = (
            _centred(_matrix(batch["x"].slice(at, BLOCK_ROWS), width), n, sums)
            for batch in batches
            for at in range(0, batch.num_rows, BLOCK_ROWS)
        )
        if (triangle := _triangle(blocks)) is not None:
            yield pa.RecordBatch.from_pydict({"place": [TaskContext.get().partitionId()], "triangle": [triangle.tobytes()]})

    def stack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        triangle = _triangle(np.frombuffer(x.as_buffer()).reshape(-1, width) for x in rows["triangle"])
        return pa.table({"place": [rows["place"][0].as_py() // STACKED], "triangle": [triangle.tobytes()]})

    ensure_checkpoint_dir(vectors.sparkSession)
    schema = "place long, triangle binary"
    triangles = vectors.select("x").mapInArrow(reduce_vectors, schema).checkpoint()
    while triangles.count() > 1:
        group = F.floor(F.col("place") / STACKED)
        triangles = triangles.groupBy(group.alias("group")).applyInArrow(stack, schema).checkpoint()
    triangle = np.frombuffer(triangles.first()["triangle"]).reshape(-1, width)
    square = np.zeros((width, width))
    square[: len(triangle)] = triangle
    directions, squares = main_directions(square, min(k, width))
    real = squares[: len(directions)] > squares[0] * (width * np.finfo(float).eps) ** 2
    return Whitening(n, sums, directions[real], squares[: len(directions)][real] / n, float(squares.sum()) / n)


def _whitened(model: Whitening, vectors: np.ndarray) -> np.ndarray:
    return _centred(vectors, model.n, model.sums) @ (model.directions / np.sqrt(model.variances)[:, None]).T


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add ``whitened`` to rows with a vector in ``x``: its place along each main direction, in standard deviations."""
    width = len(model.sums)

    def project(batches):
        for batch in batches:
            rows = _whitened(model, _matrix(batch["x"], width)) if width else np.zeros((batch.num_rows, 0))
            places = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
            yield batch.append_column("whitened", pa.ListArray.from_arrays(places, pa.array(rows.ravel(), pa.float64())))

    schema = vectors.drop("whitened").withColumn("whitened", F.lit(None).cast("array<double>")).schema
    return vectors.drop("whitened").mapInArrow(project, schema)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity matrix."""
    k = len(model.variances)
    if not k:
        return 0.0

    def products(x: pa.Array) -> np.ndarray:
        rows = _whitened(model, _matrix(x, len(model.sums)))
        return (rows.T @ rows).ravel()

    covariance = np.array(_sums(vectors, products, "double")).reshape(k, k) / model.n
    return float(np.abs(covariance - np.eye(k)).max())


def whitened_embeddings(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """First ``k`` whitened components of every embedding, learned from each distinct vector once.

    One row a vector and component, with the share of variance that the component
    explains, the vector's exact squared distance from the mean (times the square
    of ``n``, the number of distinct vectors) and how far the whitening is off.
    """
    embeddings = usable_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    vectors = embeddings.select("vec_id", in_steps().alias("x"))
    distinct = stored(vectors.select("x").distinct())
    model = fit_whitening(distinct, k)
    sums = F.array(*(F.lit(x).cast("long") for x in model.sums)).cast("array<long>")
    off = F.zip_with("x", sums, lambda x, s: F.coalesce(x, F.lit(0)) * F.lit(model.n).cast("long") - s)
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)).cast("array<double>")
    return (
        whiten(vectors, model)
        .withColumn("deviation", F.aggregate(off, F.lit(0).cast("long"), lambda total, x: total + x * x))
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("place")).alias("explained"),
            F.lit(identity_error(distinct, model)).alias("identity_error"),
        )
    )
