"""Score document quality with a byte-level convolutional network trained on labelled examples.

Training uses local SGD (Stich, "Local SGD converges fast and communicates little", 2019). Examples are
partitioned into shards of bounded size. In each round, every shard trains from the same weights in its own
task, and the results are averaged. Only weights are collected to the driver, about 23 kB per shard per round.
Scoring reads each text in full and needs no shuffle. See :mod:`creditloom.llm.byte_network` for the network.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.byte_network import Network
from creditloom.llm.columns import map_chunks, named, text_of, with_struct_fields
from creditloom.operators.relational import aggregate, derive_columns
from creditloom.scratch import materialise
from creditloom.shipping import ship_library

ROUNDS = 4
STEPS_PER_ROUND = 40
TEXTS_PER_STEP = 16
# Adam's initial learning rate (decayed linearly over rounds) and its moment decay rates, beta1 and beta2.
STEP_SIZE = 0.02
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.99

_RESULT_TYPE = pa.struct({"score": pa.float64(), "predicted": pa.int32()})


def train_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_examples: int = 8_192,
    examples_per_shard: int = 1_024,
    n_filters: int = 32,
    width: int = 6,
    channels: int = 8,
    seed: int = 0,
) -> Network:
    """Train a network on the full texts of the ``max_examples`` labelled documents with the lowest id hashes.

    Labels must be 0 or 1. Other values, nulls, and labels with a null or unmatched id are ignored. Multiple
    labels for an id are averaged, and multiple texts are deduplicated to the one with the lowest hash. With no
    examples, every score is 0.5. The result depends on the data and the seed, not on partitioning.
    """
    ship_library(docs.sparkSession)
    examples = materialise(
        _sample_training_examples(
            docs, labels, id_col, text_col, label_col, max_examples
        )
    )
    n_examples, n_positives = examples.selectExpr(
        "count(*)", "coalesce(sum(label), 0)"
    ).first()
    prior_log_odds = math.log((n_positives + 1) / (n_examples - n_positives + 1))
    network = Network.untrained(n_filters, width, channels, prior_log_odds, seed)
    if not n_examples:
        return network

    n_shards = math.ceil(n_examples / examples_per_shard)
    shards = derive_columns(
        examples, shard=f"int(pmod(draw, {n_shards}))"
    ).repartitionById(n_shards, "shard")
    for round_idx in range(ROUNDS):
        network = _train_and_average_shards(
            shards, network, STEP_SIZE * (1 - round_idx / ROUNDS), (seed, round_idx)
        )
    return network


def score_quality(
    docs: DataFrame, network: Network, *, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Scores depend only on the text, so identical texts get the same score. Null is scored as an empty string.
    Each task needs memory of about six times the size of its longest text.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = network.probabilities(texts)
        return pa.StructArray.from_arrays(
            [scores, (scores >= threshold).astype(np.int32)], fields=_RESULT_TYPE
        )

    return with_struct_fields(
        docs, map_chunks(score_batch, text_of(text_col), _RESULT_TYPE)
    )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    max_examples: int,
) -> DataFrame:
    """Sample ids first, so at most ``max_examples`` narrow rows are broadcast and only their texts are shuffled."""
    texts = docs.select(named(id_col), text_of(text_col)).toDF("id", "text")
    raw_labels = labels.select(named(id_col), named(label_col).try_cast("double")).toDF(
        "id", "label"
    )
    valid_labels = aggregate(
        raw_labels.filter("label IN (0, 1)"), ["id"], label="avg(label)"
    )
    valid_labels = derive_columns(
        valid_labels.join(texts.select("id").distinct(), "id"), draw="xxhash64(id)"
    )
    sampled = texts.join(
        F.broadcast(valid_labels.orderBy("draw", "id").limit(max_examples)), "id"
    )
    return aggregate(
        sampled, ["id", "draw", "label"], text="min_by(text, xxhash64(text))"
    ).drop("id")


def _train_and_average_shards(
    shards: DataFrame, initial: Network, step_size: float, seed: tuple[int, int]
) -> Network:
    def train(examples: pa.Table) -> pa.Table:
        shard = examples["shard"][0].as_py()
        trained = _train_shard(
            initial,
            examples.sort_by("draw"),
            step_size,
            np.random.default_rng([*seed, shard]),
        )
        return pa.table(
            {"shard": [shard]}
            | {name: [x.ravel()] for name, x in trained._asdict().items()}
        )

    schema = ", ".join(
        ["shard bigint", *(f"{name} array<float>" for name in Network._fields)]
    )
    trained = (
        shards.groupBy("shard").applyInArrow(train, schema).toArrow().sort_by("shard")
    )
    means = (
        np.stack(trained[name].to_numpy()).mean(axis=0) for name in Network._fields
    )
    return Network(*(mean.reshape(param.shape) for mean, param in zip(means, initial)))


def _train_shard(
    initial: Network, examples: pa.Table, step_size: float, rng: np.random.Generator
) -> Network:
    """Train a copy of the network on one shard for one round, using Adam."""
    texts = examples["text"].combine_chunks()
    labels = examples["label"].to_numpy()
    network = Network(*map(np.copy, initial))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    n_epochs = math.ceil(STEPS_PER_ROUND * TEXTS_PER_STEP / len(labels))
    order = np.concatenate([rng.permutation(len(labels)) for _ in range(n_epochs)])
    for step in range(1, STEPS_PER_ROUND + 1):
        batch = order[(step - 1) * TEXTS_PER_STEP : step * TEXTS_PER_STEP]
        gradients = network.gradient(texts.take(batch), labels[batch])
        for param, grad, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += (1 - MEAN_DECAY) * (grad - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (grad**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - SQUARE_DECAY**step)) + 1e-5
            param -= step_size * first_moment / (1 - MEAN_DECAY**step) / denominator
    return network
