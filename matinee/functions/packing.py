"""Binary vector serialization for steps that repeatedly transfer vectors between Spark and NumPy."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from matinee.kernels.arrays import from_matrix, pack_rows, to_matrix, unpack_rows

NUMPY_TYPES = {"float": "float32", "double": "float64"}


def pack_vectors(features_col: str | Column) -> Column:
    """Serialize a column of equal-length vectors to binary."""

    @F.arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        return pack_rows(to_matrix(vectors))

    return pack(features_col)


def unpack_vectors(features_col: str, element_type: str) -> Column:
    """Deserialize the output of ``pack_vectors`` into arrays of their original ``element_type``."""
    dtype = NUMPY_TYPES[element_type]

    @F.arrow_udf(f"array<{element_type}>")
    def unpack(packed: pa.Array) -> pa.Array:
        return from_matrix(unpack_rows(packed, dtype))

    return unpack(features_col)
