"""Checks and arithmetic on vectors held as ``array<double>``."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitevec.functions.evaluation import let

# The hosted model's embedding size, and the number of leading dimensions stored and compared.
MODEL_DIMS = 1536
DIMS = 256

# Scores are rounded to this many decimals before they are compared or ranked.
SCORE_DECIMALS = 6

# For norms outside this range, the squares overflow or underflow and a slower method is needed.
_SAFE_NORM_RANGE = (1e-150, 1e150)


def truncate_dims(vector: Column | str, dims: int = DIMS) -> Column:
    """Keep the first ``dims`` values. Vectors within the limit are neither padded nor copied."""
    return F.coalesce(F.when(F.size(vector) > dims, F.slice(vector, 1, dims)), vector)


def max_abs(vector: Column | str) -> Column:
    """Return the maximum absolute value in the vector."""
    return F.greatest(F.array_max(vector), -F.array_min(vector))


def is_finite(vector: Column | str) -> Column:
    """Check that the vector is non-empty with no null, NaN or infinite values. Never returns null."""
    return _holds_without_null_or_nan(vector, max_abs(vector) < math.inf)


def is_valid_vector(vector: Column | str, dims: int = DIMS) -> Column:
    """Check that the vector has ``dims`` finite values, not all zero, as cosine similarity needs."""
    # ln(0) is null, so a single check on the magnitude rejects both zero and infinity.
    return _holds_without_null_or_nan(
        vector, (F.size(vector) == dims) & (F.ln(max_abs(vector)) < math.inf)
    )


def l2_norm(vector: Column | str) -> Column:
    """Return the L2 norm of a vector of finite values, or 0 if it is empty."""
    fast_norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))
    stable_norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    return let(
        fast_norm,
        lambda norm: F.when(norm.between(*_SAFE_NORM_RANGE), norm).otherwise(
            stable_norm
        ),
    )


def l2_normalize(vector: Column | str) -> Column:
    """Scale a vector of finite values to unit length. A zero vector is returned unchanged."""

    def divide_by_norm(values: Column, norm: Column) -> Column:
        return F.when(norm > 0, F.transform(values, lambda x: x / norm)).otherwise(
            values
        )

    return let(
        vector,
        lambda values: let(l2_norm(values), lambda norm: divide_by_norm(values, norm)),
    )


def cosine_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two valid vectors, rounded to ``SCORE_DECIMALS``."""

    def normalized_dot(norms: Column) -> Column:
        products = F.zip_with(left, right, lambda x, y: (x / norms[0]) * (y / norms[1]))
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    return F.round(
        let(F.array(l2_norm(left), l2_norm(right)), normalized_dot), SCORE_DECIMALS
    )


def _holds_without_null_or_nan(vector: Column | str, condition: Column) -> Column:
    """Check that the condition is true and the vector contains no null or NaN values."""
    # array_contains returns null if it finds no NaN but the array has a null element.
    return F.coalesce(condition & ~F.array_contains(vector, math.nan), F.lit(False))
