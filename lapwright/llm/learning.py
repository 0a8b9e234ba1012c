"""Shared training utilities: bounded sampling of labelled documents and an Adam optimiser."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from lapwright.llm.columns import with_struct_fields

Parameters = Mapping[str, np.ndarray]


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, features: Column, max_documents: int
) -> pa.Table:
    """Collect ``label`` and the ``features`` struct's fields for up to ``max_documents`` documents, in random order.

    ``labels`` has columns ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and conflicting labels
    resolve to 0. Documents are sampled by a hash of their id, so the sample doesn't depend on the partitioning.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    sampled_docs = sampled_docs.select(
        xxhash64("doc_id", "text").alias("draw"), "label", "text"
    )
    return (
        with_struct_fields(sampled_docs, features)
        .drop("text")
        .orderBy("draw")
        .limit(max_documents)
        .toArrow()
    )


def optimize_with_adam(
    parameters: Parameters,
    gradient_fn: Callable[[], Parameters],
    num_steps: int,
    rate: float,
) -> None:
    """Update ``parameters`` in place with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    first_moment = {name: np.zeros_like(values) for name, values in parameters.items()}
    second_moment = {name: np.zeros_like(values) for name, values in parameters.items()}
    for step in range(1, num_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn().items():
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.01 * (gradient**2 - second_moment[name])
            parameters[name][...] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
