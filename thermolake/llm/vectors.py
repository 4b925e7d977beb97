"""Reading stored embedding vectors as whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST = 2.0**31


def whole_vectors(vectors: DataFrame, scale: int, offset: int = 0) -> tuple[DataFrame, int]:
    """vec_id and ``x``, which is floor(scale * component) + offset for each
    component of ``embedding`` as double, and the number of components.

    Left out are null vectors, vectors with a null or non-finite component,
    vectors so long (2^31 or more after scaling) that a product of two might
    not fit a long, and vectors that do not have the table's usual number of
    components."""
    square = F.aggregate("embedding", F.lit(0.0), lambda s, c: s + c.cast("double") * c.cast("double"))
    usable = vectors.select("vec_id", "embedding").where(square < (LONGEST / scale) ** 2)
    sizes = usable.groupBy(F.size("embedding").alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    size = usual["size"] if usual else 0
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("long") + F.lit(offset).cast("long"))
    return usable.where(F.size("embedding") == size).select(F.col("vec_id").cast("long"), x.alias("x")), size


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """The equally long lists of an Arrow column as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)
