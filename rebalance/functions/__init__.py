"""Column-level building blocks: random draws, vector arithmetic, text cleaning."""

from rebalance.functions.draws import uniform, uniform_int
from rebalance.functions.text import normalize_label_text
from rebalance.functions.vectors import (
    all_finite,
    array_all_finite,
    euclidean,
    interpolate_array,
    interpolate_scalars,
    is_finite,
    squared_distance,
)

__all__ = [
    "all_finite",
    "array_all_finite",
    "euclidean",
    "interpolate_array",
    "interpolate_scalars",
    "is_finite",
    "normalize_label_text",
    "squared_distance",
    "uniform",
    "uniform_int",
]
