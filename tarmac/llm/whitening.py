"""Whitening of embedding vectors: uncorrelated components of equal variance.

The centred vectors are never multiplied with each other, which would square their condition
number. Every task reduces its rows to a triangular factor, block by block; factors are merged a
few at a time until one is left, no larger than a vector is long, squared. The driver makes that
factor bidiagonal with Householder reflections, finds its singular values with the shifted
quotient-difference algorithm (dqds), and their directions from twisted factorisations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import drop_stored, named, stored

EPS = float(np.finfo(float).eps)
#: Vectors reduced at once, and factors merged by one task.
BLOCK = 4096
MERGED = 64
#: Singular values whose squares differ relatively by less may share directions.
CLOSE = 1e-7


def usable_vectors(table: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has a finite number in every place and the commonest length (of equals the longest)."""
    vector = named(vector_col)
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    rows = table.where(vector.isNotNull() & (F.size(vector) > 0) & sound)
    usual = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size(vector) == usual["size"]) if usual else rows


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows; whole numbers stay exact."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1)


def _blocks(batches):
    for batch in batches:
        for begin in range(0, batch.num_rows, BLOCK):
            yield _matrix(batch.column("vector").slice(begin, BLOCK))


def _sum_places(batches):
    total, n = 0, 0
    for block in _blocks(batches):
        total, n = total + block.sum(axis=0), n + len(block)
    if n:
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "total": total, "n": np.full(len(total), n)})


def vector_sums(rows: DataFrame, vector_col: str) -> tuple[int, list]:
    """How many vectors there are, and the sum of each place; exact for whole numbers."""
    kind = rows.select(named(vector_col)).schema[0].dataType.elementType.simpleString()
    kind = "long" if kind in ("tinyint", "smallint", "int", "bigint") else "double"
    vectors = rows.select(named(vector_col).cast(f"array<{kind}>").alias("vector"))
    parts = vectors.mapInArrow(_sum_places, f"place long, total {kind}, n long")
    found = parts.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("place").collect()
    return (found[0].n if found else 0), [row.total for row in found]


def _reduce(rows: np.ndarray) -> np.ndarray:
    """The square triangular factor of stacked rows."""
    factor = np.linalg.qr(rows, mode="r")
    missing = rows.shape[1] - len(factor)
    return np.vstack([factor, np.zeros((missing, rows.shape[1]))]) if missing > 0 else factor


def _factor_batch(factor: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"factor": [factor.tobytes()]})


def triangular_factor(rows: DataFrame, vector_col: str, centre) -> np.ndarray:
    """R of the QR factorisation of all centred vectors."""

    def reduce_rows(batches):
        factor = None
        for block in _blocks(batches):
            centred = centre(block)
            factor = _reduce(centred if factor is None else np.vstack([factor, centred]))
        if factor is not None:
            yield _factor_batch(factor)

    def merge(batches):
        factor = None
        for batch in batches:
            for item in batch.column("factor"):
                values = np.frombuffer(item.as_py())
                size = int(round(len(values) ** 0.5))
                part = values.reshape(size, size)
                factor = part if factor is None else _reduce(np.vstack([factor, part]))
        if factor is not None:
            yield _factor_batch(factor)

    vectors = rows.select(named(vector_col).alias("vector"))
    factors = stored(vectors.mapInArrow(reduce_rows, "factor binary"), "triangular_factors")
    while (count := factors.count()) > 1:
        merged = factors.repartition(-(-count // MERGED)).mapInArrow(merge, "factor binary")
        before, factors = factors, stored(merged, "triangular_factors")
        drop_stored(before)
    values = np.frombuffer(factors.first().factor)
    drop_stored(factors)
    return values.reshape(int(round(len(values) ** 0.5)), -1)


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of U'AV, and V, for a square matrix A."""
    work, size = matrix.copy(), len(matrix)
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        length = np.linalg.norm(x)
        if length == 0:
            return None
        v = x / length
        v[0] += 1.0 if v[0] >= 0 else -1.0
        return v / np.linalg.norm(v)

    for k in range(size):
        if (v := reflector(work[k:, k])) is not None:
            work[k:, k:] -= 2 * np.outer(v, v @ work[k:, k:])
        if k < size - 2 and (v := reflector(work[k, k + 1 :])) is not None:
            work[k:, k + 1 :] -= 2 * np.outer(work[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def _shifted_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], int]:
    """One dqds transform, and the place of the first negative pivot (or the length)."""
    new_q, new_e = [], []
    d = q[0] - shift
    for i, off in enumerate(e):
        if d < 0:
            return new_q, new_e, i
        pivot = d + off
        ratio = q[i + 1] / pivot if pivot > 0 else 1.0
        new_q.append(pivot)
        new_e.append(off * ratio)
        d = (d * ratio if pivot > 0 else q[i + 1]) - shift
    new_q.append(d)
    return new_q, new_e, len(q) if d >= 0 else len(q) - 1


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first, by dqds.

    Without subtractions but the shifts, small values come out as accurately as large ones.
    """
    found: list[float] = []
    waiting = [([float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in upper], 0.0)]
    while waiting:
        q, e, moved = waiting.pop()
        while q:
            # What is too small to change any value splits the matrix in two.
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS**2 * (moved + min(q[i], q[i + 1]))), None)
            if cut is not None:
                waiting.append((q[: cut + 1], e[:cut], moved))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            if len(q) == 1:
                found.append(moved + q[0])
                break
            # The smaller value of the last two rows is seldom far above the smallest of all.
            a, b, c = q[-2], e[-1], q[-1]
            total = a + b + c
            shift = 2 * a * c / (total + max(total * total - 4 * a * c, 0.0) ** 0.5) if total > 0 else 0.0
            new_q, new_e, good = _shifted_step(q, e, shift)
            if good == len(q) - 1:
                # Only the last pivot is negative: it tells how far the shift was too large.
                shift = max(shift + new_q[-1], 0.0)
                new_q, new_e, good = _shifted_step(q, e, shift)
            while good < len(q):
                shift = shift / 4 if shift > EPS * moved and shift > 1e-300 else 0.0
                new_q, new_e, good = _shifted_step(q, e, shift)
            q, e, moved = new_q, new_e, moved + shift
    return np.sort(np.array(found))[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, list[float], list[float]]:
    """Twisted factorisations of B'B - value: the pivot at every twist, and both sets of multipliers."""
    size, tiny = len(diagonal), 1e-290
    d = diagonal**2
    low = np.where(diagonal[:-1] != 0, upper / np.where(diagonal[:-1] != 0, diagonal[:-1], 1), 0.0)
    down, up = [0.0] * (size - 1), [0.0] * (size - 1)
    s, p = [-value] * size, [0.0] * size
    for i in range(size - 1):
        pivot = s[i] + d[i] or tiny
        down[i] = d[i] * low[i] / pivot
        s[i + 1] = down[i] * low[i] * s[i] - value
    p[-1] = d[-1] - value
    for i in range(size - 2, -1, -1):
        pivot = d[i] * low[i] ** 2 + p[i + 1] or tiny
        ratio = d[i] / pivot
        up[i] = low[i] * ratio
        p[i] = p[i + 1] * ratio - value
    return np.abs(np.array(s) + np.array(p) + value), down, up


def _solve(twist: int, down: list[float], up: list[float]) -> np.ndarray:
    vector = np.zeros(len(down) + 1)
    vector[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        vector[i] = -down[i] * vector[i + 1]
    for i in range(twist, len(up)):
        vector[i + 1] = -up[i] * vector[i]
    return vector / np.linalg.norm(vector)


def singular_directions(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors of a bidiagonal matrix, one column for each squared singular value.

    The twist with the smallest pivot gives the vector. Values closer than :data:`CLOSE` can give the
    same one twice; such a vector comes from the next twist that leads in a new direction.
    """
    # A zero off-diagonal item or pivot would hide the other directions; this changes no value.
    scale = float(np.abs(diagonal).max(initial=0.0)) or 1.0
    diagonal = np.where(np.abs(diagonal) < EPS**2 * scale, EPS**2 * scale, diagonal)
    out: list[np.ndarray] = []
    for k, value in enumerate(values):
        near = [v for v, other in zip(out, values) if other - value <= CLOSE * other]
        pivots, down, up = _twisted(diagonal, upper, float(value))
        pivots = np.nan_to_num(pivots, nan=np.inf)
        best, size = None, 0.0
        for twist in np.argsort(pivots, kind="stable"):
            with np.errstate(all="ignore"):
                vector = _solve(int(twist), down, up)
            if not np.isfinite(vector).all():
                continue
            for _ in range(2):
                for other in near:
                    vector = vector - (other @ vector) * other
            if np.linalg.norm(vector) > size:
                best, size = vector, float(np.linalg.norm(vector))
            if size > 0.1:
                break
        out.append(best / size if size > 0 else np.eye(len(diagonal))[k])
    return np.stack(out, axis=1)


@dataclass
class Whitening:
    """Centre, directions and variances of a set of vectors, largest variance first."""

    n: int
    sums: list
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vector: Column) -> Column:
        """Components of a vector column as array<double>, each with variance 1 over the fitted vectors."""
        n, sums, scaled = self.n, self.sums, self.directions / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            if not len(vectors):
                return pa.array([], pa.list_(pa.float64()))
            out = centred(_matrix(vectors), n, sums) @ scaled
            offsets = np.arange(0, out.size + 1, out.shape[1], dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(out.ravel()))

        return project(vector)


def centred(block: np.ndarray, n: int, sums: list) -> np.ndarray:
    """Vectors minus the mean; its whole part goes first, so that large values lose no digits."""
    whole = [total // n for total in sums]
    rest = np.array([(total - n * w) / n for total, w in zip(sums, whole)])
    return (block - np.array(whole, dtype=block.dtype)) - rest


def fit_whitening(rows: DataFrame, vector_col: str, components: int = 32) -> Whitening | None:
    """Learn the whitening of the vectors of ``rows``, which are as :func:`usable_vectors` leaves them.

    Components without variance (of constant or dependent places) are left out. None without rows
    or without any variance. The driver holds a few matrices as wide as a vector is long.
    """
    n, sums = vector_sums(rows, vector_col)
    if not n:
        return None
    factor = triangular_factor(rows, vector_col, lambda block: centred(block, n, sums))
    diagonal, upper, right = bidiagonal(factor)
    values = squared_singular_values(diagonal, upper)
    kept = values[:components]
    kept = kept[kept > (EPS * len(values)) ** 2 * n * max(values[0], 0.0)]
    if not len(kept):
        return None
    directions = right @ singular_directions(diagonal, upper, kept)
    return Whitening(n, sums, directions, kept / n, float((factor**2).sum()) / n)


def _products(batches):
    total = 0
    for block in _blocks(batches):
        total = total + block.T @ block
    if isinstance(total, np.ndarray):
        first, second = np.indices(total.shape)
        yield pa.RecordBatch.from_pydict({"first": first.ravel(), "second": second.ravel(), "product": total.ravel()})


def identity_error(white: DataFrame, vector_col: str, n: int) -> float:
    """Largest difference between the covariance of whitened vectors and the identity matrix."""
    vectors = white.select(named(vector_col).alias("vector"))
    sums = vectors.mapInArrow(_products, "first long, second long, product double").groupBy("first", "second")
    wanted = F.when(F.col("first") == F.col("second"), 1.0).otherwise(0.0)
    covariance = sums.agg(F.sum("product").alias("product"))
    return covariance.agg(F.max(F.abs(F.col("product") / n - wanted))).first()[0]


def whiten(table: DataFrame, vector_col: str, components: int = 32) -> DataFrame:
    """One row for each usable vector and component: the columns of ``table`` and a struct ``white``.

    An earlier column of that name is replaced. ``white`` has component (from 1, by falling variance), whitened, explained (the component's share
    of the variance), and two values that are the same in all rows: n (vectors used) and
    identity_error. Repeated rows count as often as they occur. Rows that :func:`usable_vectors`
    drops are left out; without variance there are no rows.
    """
    rows = usable_vectors(table, vector_col)
    model = fit_whitening(rows, vector_col, components)
    form = "struct<component int, whitened double, explained double, n long, identity_error double>"
    if model is None:
        return table.limit(0).withColumn("white", F.lit(None).cast(form))
    others = [named(c) for c in table.columns if c != "white"]
    projected = rows.select(F.struct(*others).alias("row"), model.apply(named(vector_col)).alias("values"))
    error = identity_error(projected, "values", model.n)
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    items = F.transform("values", lambda value, i: F.struct(
        (i + 1).cast("int").alias("component"), value.alias("whitened"), F.get(shares, i).alias("explained"),
        F.lit(model.n).cast("long").alias("n"), F.lit(error).alias("identity_error"),
    ))
    return projected.select("row", F.explode(items).alias("white")).select("row.*", "white")
