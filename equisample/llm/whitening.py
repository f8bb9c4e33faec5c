"""Whitening of embeddings: rotated and scaled so that every component has deviation one and none correlates with another.

The centred vectors form a tall matrix X whose rows stay in Spark. Its singular vectors
come from Golub-Kahan-Lanczos bidiagonalisation: a vector v is sent to all rows, which
give u = Xv and at once its way back, X'u; both sides are made orthogonal to all
earlier ones, and after as many steps as a vector has dimensions X is reduced to a
small bidiagonal matrix. The tall vectors u are never stored. Each is X times a short
vector, and its products with earlier ones follow from what came back from these.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equisample.llm.tables import cut

#: Bytes of centred vectors that one task multiplies.
BLOCK = 1 << 22
#: Directions in which vectors deviate less than this, compared with all of them, have no component.
FLAT = 1e-11
OUT = "vec_id long, component int, n long, deviation {}, whitened double, explained double, identity_error double"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of lists of equal length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def bidiagonalise(multiply: Callable[[np.ndarray], np.ndarray], width: int, size: float) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of X, falling, and its right singular vectors as columns.

    ``multiply`` takes w and returns X'Xw followed by the squared length of Xw; ``size``
    is the root of the sum of all squares in X. Where a step leads nowhere new, the next
    one starts from a fresh direction, so repeated and zero singular values are found too.
    """
    rng = np.random.default_rng(11)
    right = np.zeros((width, width))  # rows v
    short, back = np.zeros((width, width)), np.zeros((width, width))  # rows w with u = Xw, and rows X'u
    small = np.zeros((width, width))

    def orthogonal(v: np.ndarray, done: int) -> np.ndarray:
        for _ in range(2):
            v = v - right[:done].T @ (right[:done] @ v)
        return v

    v = rng.standard_normal(width)
    for j in range(width):
        right[j] = v / np.linalg.norm(v)
        w = right[j]
        for _ in range(2):
            w = w - short[:j].T @ (back[:j] @ w)
        *product, square = multiply(w)
        alpha = np.sqrt(square)
        v = np.zeros(width)
        if alpha > FLAT * size:
            small[j, j], short[j], back[j] = alpha, w / alpha, np.array(product) / alpha
            v = orthogonal(back[j] - alpha * right[j], j + 1)
        if j + 1 < width:
            if np.linalg.norm(v) > FLAT * size:
                small[j, j + 1] = np.linalg.norm(v)
            else:
                v = orthogonal(rng.standard_normal(width), j + 1)
    _, values, rotation = np.linalg.svd(small)
    return values, (rotation @ right).T


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Each vector's values along the ``components`` directions in which the vectors deviate most.

    ``vectors`` needs vec_id and embedding, an array of numbers; other columns are ignored.
    Vectors that are null, or hold a null or a non-finite number, take no part, nor do those
    of another length than most. Repeated rows count each for itself. Directions in which all
    vectors are equal have no component, so equal vectors, or a single one, give no rows.

    Returns vec_id, component (from 1, by falling deviation), n (number of vectors), deviation
    (squared distance from the mean, times n squared; exact for whole numbers, and null where
    these exceed a long), whitened, explained (the component's share of all variance) and
    identity_error (the largest error of the whitened vectors' covariance).
    """
    kind = vectors.schema["embedding"].dataType.elementType.typeName()
    whole = kind in ("byte", "short", "integer", "long")
    kind = "long" if whole else "double"
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull() & ~odd).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(f"array<{kind}>").alias("v"))
    common = rows.where(F.size("v") > 0).groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    none = vectors.sparkSession.createDataFrame([], OUT.format(kind))
    if common is None:
        return none
    width, n = common
    rows = rows.where(F.size("v") == width)

    sums = np.array(rows.agg(*[F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(width)]).first())
    # The mean in two parts: subtracting the first is exact for whole numbers, however large.
    near = np.rint(sums / n).astype(sums.dtype)
    rest = (sums - n * near) / n

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = (_matrix(batch.column("v"), width) - near) - rest
            step = max(BLOCK // (8 * width), 1)
            yield pa.RecordBatch.from_pydict({"x": [x[i:i + step].tobytes() for i in range(0, len(x), step)]})

    blocks = cut(rows.select("v").mapInArrow(pack, "x binary")).coalesce(-(-n * width * 8 // BLOCK))

    def total(f: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The numbers that ``f`` makes of each block, added up over all blocks; they are never more than width * (width + 1)."""
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part = sum(f(np.frombuffer(x.as_buffer()).reshape(-1, width)) for batch in batches for x in batch.column("x"))
            if np.ndim(part):
                yield pa.RecordBatch.from_pydict({"place": np.arange(len(part)), "part": part})

        parts = blocks.mapInArrow(run, "place long, part double").groupBy("place").agg(F.sum("part").alias("part"))
        return np.array([row["part"] for row in sorted(parts.collect())])

    def multiply(w: np.ndarray) -> np.ndarray:
        def there_and_back(x: np.ndarray) -> np.ndarray:
            u = x @ w
            return np.append(u @ x, u @ u)

        return total(there_and_back)

    size = float(np.sqrt(total(lambda x: np.array([np.square(x).sum()]))[0]))
    if not size:
        return none
    values, directions = bidiagonalise(multiply, width, size)
    count = min(int((values > FLAT * size).sum()), components)
    scaled = directions[:, :count] / (values[:count] / np.sqrt(n))
    covariance = total(lambda x: ((x @ scaled).T @ (x @ scaled) / n).ravel()).reshape(count, count)
    error = float(np.abs(covariance - np.eye(count)).max())
    explained = (values[:count] / size) ** 2

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("v"), width)
            from_mean = n * x - sums
            deviation = np.square(from_mean).sum(axis=1)
            beyond = np.square(from_mean.astype(float)).sum(axis=1) >= 2.0 ** 63 if whole else np.zeros(len(x), dtype=bool)
            z = ((x - near) - rest) @ scaled
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), count))),
                "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)), "n": np.full(z.size, n),
                "deviation": pa.array(np.repeat(deviation, count), mask=np.repeat(beyond, count)), "whitened": z.ravel(),
                "explained": np.tile(explained, len(x)), "identity_error": np.full(z.size, error)})

    return rows.mapInArrow(project, OUT.format(kind))
