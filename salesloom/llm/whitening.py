"""Whitening of embeddings from exact, bit-sliced cross-products.

Entries become whole numbers. In every task, each dimension is shifted to start
at zero and cut into bit planes, and each plane's bits of 64 rows are packed into
one word. The number of ones that two planes share, weighted by their two places,
adds up to the cross-product of their dimensions, without any rounding. Spark
sums those over all tasks, so the covariance does not depend on how the rows were
dealt, and only dimensions x dimensions numbers reach the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps between two neighbouring whole numbers of an entry.
STEPS = 1024
#: Entries of this size or more have no whole number at that resolution.
TOO_LARGE = 2.0 ** 31
#: Components with a smaller share of the largest variance are rounding errors.
NO_VARIANCE = 1e-12


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Column sums and column-by-column sums of products of a matrix of whole
    numbers with at least one row, as Python integers."""
    rows, dims = x.shape
    low = x.min(axis=0)
    shifted = np.zeros((dims, -(-rows // 64) * 64), np.int64)
    shifted[:, :rows] = (x - low).T
    bits = max(1, int(shifted.max()).bit_length())
    planes = np.stack(
        [np.packbits((shifted >> b & 1).astype(np.uint8), axis=1).view(np.uint64) for b in range(bits)], axis=1)
    # Python integers where 64 bits could overflow.
    weights = 2 ** np.arange(bits).astype(np.int64 if 2 * bits + rows.bit_length() < 62 else object)
    products = np.zeros((dims, dims), object)
    for i in range(dims):
        shared = sum(
            weights[b] * (np.bitwise_count(planes[i, b] & planes[i:]).sum(axis=2, dtype=np.int64) @ weights)
            for b in range(bits))
        products[i, i:] = products[i:, i] = shared
    sums, low = shifted.sum(axis=1).astype(object), low.astype(object)
    products += np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)
    return sums + rows * low, products


def _whole_numbers(batch: pa.RecordBatch, dims: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and entries, as whole numbers, of the vectors with ``dims`` entries."""
    batch = batch.filter(pc.equal(pc.list_value_length(batch.column(1)), dims))
    entries = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return batch.column(0), np.floor(STEPS * entries).astype(np.int64).reshape(-1, dims)


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (dims, i, j, total) of one task: the number of vectors of each length
    where i and j are null, their sums where j is, and their products."""
    totals: dict[int, list] = defaultdict(lambda: [0, 0, 0])
    for batch in batches:
        for dims in pc.unique(pc.list_value_length(batch.column(1))).to_pylist():
            _, x = _whole_numbers(batch, dims)
            for k, part in enumerate((len(x), *cross_products(x))):
                totals[dims][k] = totals[dims][k] + part
    for dims, (n, sums, products) in totals.items():
        cells = [(None, None, n)] + [(i, None, s) for i, s in enumerate(sums)]
        cells += [(i, j, products[i, j]) for i in range(dims) for j in range(i, dims)]
        i, j, total = zip(*cells)
        yield pa.RecordBatch.from_arrays(
            [pa.array([dims] * len(cells), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()),
             pa.array(map(Decimal, total), pa.decimal128(38, 0))], ["dims", "i", "j", "total"])


@dataclass
class Whitening:
    """A fitted map from vectors to uncorrelated components of variance one."""

    n: int
    #: Sum of each dimension's whole numbers.
    sums: np.ndarray
    #: One column per component: its unit vector over its deviation.
    axes: np.ndarray
    #: Each component's share of the total variance.
    explained: np.ndarray
    #: Largest difference between the components' covariance and the identity.
    identity_error: float


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors without null, non-finite or oversized entries."""
    bad = F.exists(vector_col, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) >= TOO_LARGE))
    return vectors.select(id_col, vector_col).where((F.size(vector_col) > 0) & ~bad)


def fit_whitening(usable: DataFrame, components: int = 8) -> Whitening | None:
    """The first ``components`` of all vectors of the commonest length; None if
    there are no vectors."""
    cells = (
        usable.mapInArrow(_sum_products, "dims int, i int, j int, total decimal(38,0)")
        .groupBy("dims", "i", "j").agg(F.sum("total").alias("total")).collect())
    if not cells:
        return None
    n, dims = max((int(c.total), c.dims) for c in cells if c.i is None)
    sums, products = np.zeros(dims, object), np.zeros((dims, dims), object)
    for c in cells:
        if c.dims == dims and c.j is not None:
            products[c.i, c.j] = products[c.j, c.i] = int(c.total)
        elif c.dims == dims and c.i is not None:
            sums[c.i] = int(c.total)
    # Centred as whole numbers; only this division rounds.
    covariance = ((n * products - np.outer(sums, sums)) / n ** 2).astype(np.float64)
    variances, vectors = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-variances)[:components] if variances[k] > NO_VARIANCE * variances[-1]]
    axes = vectors[:, order] / np.sqrt(variances[order])
    error = np.abs(axes.T @ covariance @ axes - np.eye(len(order))).max(initial=0.0)
    return Whitening(n, sums, axes, variances[order] / np.trace(covariance), float(error))


def whiten(
    vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Every vector's first ``components`` whitened coordinates.

    One row per vector and component: vec_id, component (from 1, by falling
    variance), n (vectors fitted), deviation (n squared times the vector's squared
    distance from the mean, in whole numbers of 1/1024), whitened, explained (the
    component's share of all variance) and identity_error.

    Vectors that are null, empty or hold a null, non-finite or oversized entry
    (2**31 or more) give no rows, nor do those whose length isn't the commonest
    (the longer one in a tie). Repeated rows count and return as often as they
    occur. Components without variance are left out, so equal vectors give none.
    """
    usable = usable_vectors(vectors, id_col, vector_col)
    model = fit_whitening(usable, components)
    key_type = usable.schema[0].dataType.simpleString()
    schema = (f"vec_id {key_type}, component int, n long, deviation decimal(38,0), "
              "whitened double, explained double, identity_error double")
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dims, kept = model.axes.shape
        for batch in batches:
            ids, x = _whole_numbers(batch, dims)
            if not len(x):
                continue
            largest = max(map(abs, model.sums)) + model.n * int(np.abs(x).max())
            kind = np.int64 if dims * largest ** 2 < 2 ** 63 else object
            apart = model.n * x.astype(kind) - model.sums.astype(kind)
            deviation = pa.array(map(Decimal, (apart ** 2).sum(axis=1).tolist()), pa.decimal128(38, 0))
            whitened = (apart / model.n).astype(np.float64) @ model.axes
            of = pa.array(np.repeat(np.arange(len(x)), kept))
            size = len(of)
            yield pa.RecordBatch.from_arrays(
                [ids.take(of), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(size, model.n)), deviation.take(of), pa.array(whitened.ravel()),
                 pa.array(np.tile(model.explained, len(x))), pa.array(np.full(size, model.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(run, schema)
