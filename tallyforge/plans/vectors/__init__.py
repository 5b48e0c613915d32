"""Classification jobs for labelled vectors."""

from tallyforge.plans.vectors.classifiers import (
    classify_vector_files,
    nearest_centroid_classifier,
    nearest_neighbour_classifier,
)

__all__ = [
    "classify_vector_files",
    "nearest_centroid_classifier",
    "nearest_neighbour_classifier",
]
