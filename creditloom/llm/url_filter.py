"""URL classification using hand-written rules, with gradient-boosted trees as the fallback.

The model uses only features of the URL string, so it can also score hosts that are not on any list.
Feature extraction, rule matching and prediction all run in the JVM. Rules are applied with a join,
so the rules table can be of any size.
"""

import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.columns import named, text_of, temp_column_name, with_struct_fields
from creditloom.operators.relational import aggregate, derive_columns, join_lookup
from creditloom.scratch import materialise
from creditloom.session import configure_session, get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"
# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
SMOOTHING = 10
NUM_FOLDS = 5
EXAMPLES_PER_TASK = 25_000

# Suffixes to target-encode: the host's last one, two and three labels, and the path's file extension.
_SUFFIX_PATTERNS = (
    ("host", r"(?:^|\.)([^.]*+)\z"),
    ("host", r"(?:^|\.)([^.]*+\.[^.]*+)\z"),
    ("host", r"(?:^|\.)([^.]*+\.[^.]*+\.[^.]*+)\z"),
    ("path", r"\.([^./]*+)\z"),
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lower-case host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")

    @property
    def name(self) -> str:
        """The host followed by the path, e.g. ``example.org/private/``."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A fitted classifier and its suffix statistics. ``trees`` is None unless both classes were seen."""

    trees: GBTClassificationModel | None
    suffix_counts: DataFrame
    block_rate: float


def train_url_model(
    labelled_df: DataFrame,
    *,
    url_col: str = "url",
    label_col: str = "blocked",
    max_examples: int = 200_000,
    trees: int = 12,
    depth: int = 4,
) -> UrlModel:
    """Train a classifier on boolean-labelled URLs, sampling the ``max_examples`` rows with the lowest hash.

    The sample size also bounds the broadcast suffix statistics to four small rows per example.
    Rows with a null URL or label are dropped, and the rest are deduplicated before sampling. With a
    single class the model always predicts that class; with no examples it allows everything.
    """
    valid_df = labelled_df.filter(
        named(url_col).isNotNull() & named(label_col).isNotNull()
    )
    valid_df = valid_df.select(
        text_of(url_col), named(label_col).cast("boolean").cast("int")
    ).toDF("url", "label")
    sample = (
        valid_df.distinct()
        .orderBy(F.xxhash64("url"), "url", "label")
        .limit(max_examples)
    )
    sample = sample.repartition(get_shuffle_partitions(labelled_df.sparkSession), "url")
    examples = materialise(
        sample.select(_parse_url_parts(F.col("url")).alias("parts"), "label")
    )
    num_examples, num_blocked = examples.agg(F.count("*"), F.sum("label")).first()
    block_rate = num_blocked / num_examples if num_examples else 0.0

    parts = F.col("parts")
    keys = _hash_suffix_keys(parts)
    fold = F.pmod(F.hash(parts["url"]), F.lit(NUM_FOLDS))
    suffixes = examples.select(
        F.explode(F.array(*keys)).alias("suffix"), fold.alias("fold"), "label"
    )
    fold_counts = aggregate(
        suffixes, ["suffix", "fold"], seen="count(*)", blocked="sum(label)"
    )
    suffix_counts = materialise(
        aggregate(suffixes, ["suffix"], seen="count(*)", blocked="sum(label)")
    )
    if block_rate in (0, 1):
        return UrlModel(None, suffix_counts, block_rate)

    # Use out-of-fold (OOF) statistics so that an example's label does not leak into its features.
    oof_exprs = (
        f"sum({name}) OVER (PARTITION BY suffix) - {name}"
        for name in ("seen", "blocked")
    )
    oof_counts = fold_counts.selectExpr("xxhash64(suffix, fold)", *oof_exprs)
    fold_keys = [F.xxhash64(key, fold) for key in keys]
    examples, statistics, _ = _with_key_statistics(
        examples, fold_keys, oof_counts, block_rate
    )
    features = examples.select(
        "parts.url", _build_feature_vector(parts, statistics).alias("features"), "label"
    )
    # Boosting runs several short jobs per tree, so use few partitions. Sort for a deterministic row order.
    train_df = features.repartition(
        num_examples // EXAMPLES_PER_TASK + 1, "url"
    ).sortWithinPartitions("url", "label")
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=2, seed=0
    )
    return UrlModel(classifier.fit(materialise(train_df)), suffix_counts, block_rate)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: DataFrame | Sequence[UrlRule] = (),
    *,
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the model's ``block_score``, and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased; the path
    runs from there to ``?`` or ``#``. The longest matching rule takes precedence, and block rules win
    ties. If no rule matches, the URL is blocked when its score exceeds ``threshold``. A URL that is null
    or lacks ``://`` has an empty host and path, and is classified by the model.

    A ``rules`` DataFrame must have the fields of :class:`UrlRule` as columns. Feature extraction takes
    time proportional to the URL's length times its number of distinct characters.
    """
    parts_col, key_col, rule_col = (temp_column_name() for _ in range(3))
    parts = F.col(parts_col)
    matched_rule = F.col(rule_col)
    parsed_df = pages.withColumn(parts_col, _parse_url_parts(text_of(url_col)))
    parsed_df = parsed_df.withColumn(
        key_col, F.struct(parts["host"].alias("host"), parts["path"].alias("path"))
    )
    rule_matches = _match_rules(parsed_df.select(f"{key_col}.*"), rules).toDF(
        key_col, rule_col
    )
    scored_df, score, temp_cols = _with_model_scores(
        join_lookup(parsed_df, rule_matches, [key_col]), parts, model
    )
    result = F.struct(
        parts["host"].alias("host"),
        parts["path"].alias("path"),
        matched_rule["name"].alias("rule"),
        score.alias("block_score"),
        F.coalesce(
            matched_rule["verdict"], F.when(score > threshold, BLOCK).otherwise(ALLOW)
        ).alias("verdict"),
    )
    return with_struct_fields(scored_df, result).drop(
        parts_col, key_col, rule_col, *temp_cols
    )


def _match_rules(urls: DataFrame, rules: DataFrame | Sequence[UrlRule]) -> DataFrame:
    """Return the highest-precedence rule for each distinct host and path that matches one.

    Each host suffix is first joined to the lengths of its rules' path prefixes. The URL's path is then
    truncated to each length and equi-joined to the rules. A URL is therefore paired only with matching
    rules, however many rules its host has.
    """
    spark = configure_session(urls.sparkSession)
    if not isinstance(rules, DataFrame):
        schema = pa.schema(dict.fromkeys(["verdict", "host", "path"], pa.string()))
        rules = spark.createDataFrame(
            pa.Table.from_pylist(list(map(asdict, rules)), schema)
        )
    keys = ["host AS suffix", "coalesce(path, '') AS prefix"]
    rules = materialise(
        aggregate(rules, keys, allows=f"bool_and(verdict <=> '{ALLOW}')")
    )
    prefix_lengths = materialise(
        aggregate(rules, ["suffix"], lengths="collect_set(length(prefix))")
    )
    (max_labels,) = prefix_lengths.selectExpr(
        "coalesce(max(size(split(suffix, '[.]'))), 1)"
    ).first()

    suffixes = f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    host_matches = derive_columns(urls, suffix=f"explode({suffixes})").join(
        prefix_lengths, "suffix"
    )
    path_prefixes = derive_columns(
        host_matches, prefix="explode(transform(lengths, n -> left(path, n)))"
    )
    name = "suffix || prefix"
    verdict = f"IF(allows, '{ALLOW}', '{BLOCK}')"
    return aggregate(
        path_prefixes.join(rules, ["suffix", "prefix"]),
        ["struct(host, path)"],
        ruling=f"min(struct(-length({name}) AS brevity, allows, {name} AS name, {verdict} AS verdict))",
    )


def _with_model_scores(
    df: DataFrame, parts: Column, model: UrlModel
) -> tuple[DataFrame, Column, list[str]]:
    """Apply the model. Return the DataFrame, the score expression and the temporary column names."""
    if model.trees is None:
        return df, F.lit(float(model.block_rate)), []
    keys = _hash_suffix_keys(parts)
    df, statistics, temp_cols = _with_key_statistics(
        df, keys, model.suffix_counts, model.block_rate
    )
    features_col = temp_column_name()
    probability_col = temp_column_name()
    gbt = model.trees
    params = {gbt.featuresCol: features_col, gbt.probabilityCol: probability_col}
    params |= {gbt.rawPredictionCol: "", gbt.predictionCol: ""}
    predictions = gbt.transform(
        df.withColumn(features_col, _build_feature_vector(parts, statistics)), params
    )
    return (
        predictions,
        vector_to_array(F.col(probability_col))[1],
        [*temp_cols, features_col, probability_col],
    )


def _parse_url_parts(url: Column) -> Column:
    host, path, query = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)([^#]*)", group)
        for group in (1, 2, 3)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.struct(
        url.alias("url"), host.alias("host"), path.alias("path"), query.alias("query")
    )


def _hash_suffix_keys(parts: Column) -> list[Column]:
    return [
        F.xxhash64(F.lit(regex), F.regexp_extract(parts[part], regex, 1))
        for part, regex in _SUFFIX_PATTERNS
    ]


def _with_key_statistics(
    df: DataFrame, keys: list[Column], counts: DataFrame, block_rate: float
) -> tuple[DataFrame, list[Column], list[str]]:
    """Broadcast-join ``counts`` on each key.

    Return the joined DataFrame, expressions for each key's smoothed block rate and log frequency,
    and the temporary column names.
    """
    statistics, temp_cols = [], []
    for key in keys:
        aliases = [temp_column_name() for _ in counts.columns]
        df = df.join(
            F.broadcast(counts.toDF(*aliases)), key == F.col(aliases[0]), "left"
        )
        num_seen, num_blocked = map(F.zeroifnull, aliases[1:])
        statistics += [
            (num_blocked + SMOOTHING * block_rate) / (num_seen + SMOOTHING),
            F.log1p(num_seen),
        ]
        temp_cols += aliases
    return df, statistics, temp_cols


def _build_feature_vector(parts: Column, statistics: list[Column]) -> Column:
    url, host, path, query = (parts[name] for name in ("url", "host", "path", "query"))
    lengths = [F.length(part) for part in (url, host, path, query)]
    depths = [_count_characters(host, "."), _count_characters(path, "/")]
    digit_ratios = [
        _count_characters(part, string.digits) / F.greatest(F.length(part), F.lit(1))
        for part in (url, host)
    ]
    symbol_counts = [
        _count_characters(query, "?&"),
        _count_characters(host, "-"),
        _count_characters(host, "@:"),
        _count_characters(url, "%"),
    ]
    features = [
        *lengths,
        *depths,
        *digit_ratios,
        shannon_entropy(url),
        shannon_entropy(host),
        *symbol_counts,
        *statistics,
    ]
    return array_to_vector(F.array(*features).cast("array<double>"))


def shannon_entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy in bits, or 0 for an empty string."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = (
            F.length(text) - F.length(F.replace(text, character))
        ) / F.length(text)
        return acc - probability * F.log2(probability)

    return F.aggregate(
        F.array_remove(F.array_distinct(F.split(text, "")), ""),
        F.lit(0.0),
        add_entropy_term,
    )


def _count_characters(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))
