"""Rule-based URL classification, falling back to logistic regression on hashed character n-grams.

Everything uses native Spark expressions, including training: no Python runs on the executors, and classification
needs no shuffle.
"""

import json
import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    inline,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sqrt,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tillflow.sources.scratch import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"
TRAINING_ROWS = 50_000
NUM_FEATURES = 1 << 15
NGRAM_SIZES = (3, 4, 5)
_BIAS_VALUE = 4.0


@dataclass(frozen=True)
class Rule:
    """A ``verdict`` for the URLs of a ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(f"A rule needs a host and the verdict {ALLOW} or {BLOCK}.")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per n-gram hash bucket and a bias in log-odds."""

    weights: Sequence[float]
    bias: float = 0.0

    def probability(self, features: Column) -> Column:
        """Return the probability that a URL with these ``url_features`` should be blocked."""
        # The JSON is parsed once during query planning; a list literal would cost one JVM call per element.
        weights = from_json(lit(json.dumps(list(self.weights))), "array<double>")
        logit = aggregate(
            features,
            lit(self.bias),
            lambda acc, f: acc + weights[f["bucket"]] * f["value"],
        )
        return 1 / (1 + exp(-logit))


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the host, with ASCII letters lowercased, and the path from a URL.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, and the path from there to ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def url_features(host: Column, path: Column, num_buckets: int = NUM_FEATURES) -> Column:
    """Return ``(bucket, value)`` for each n-gram. Host and path are normalised separately so neither dominates."""

    def hash_ngrams(namespace: str, text: Column) -> Column:
        # Map all separators to dots so that a word has the same n-grams in any position.
        padded = concat(lit("."), translate(lower(text), "-_/", "..."), lit("."))
        ngrams = concat(
            *[
                regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))"))
                for size in NGRAM_SIZES
            ]
        )
        buckets = transform(
            ngrams, lambda ngram: pmod(F.hash(lit(namespace), ngram), num_buckets)
        )
        # Wrapping the array in a single-element array binds it to a lambda variable, so it is evaluated only once.
        return transform(array(buckets), normalise)[0]

    def normalise(buckets: Column) -> Column:
        value = (1 / sqrt(F.size(buckets))).alias("value")
        return transform(buckets, lambda bucket: struct(bucket.alias("bucket"), value))

    return concat(hash_ngrams("host", host), hash_ngrams("path", path))


def fit_url_model(
    labelled: DataFrame,
    max_rows: int = TRAINING_ROWS,
    num_buckets: int = NUM_FEATURES,
    num_steps: int = 25,
    l1_penalty: float = 0.5,
) -> UrlModel:
    """Fit a model on up to ``max_rows`` distinct ``(url, blocked)`` rows, sampled by hash.

    Runs ``num_steps`` of accelerated proximal gradient descent, with one aggregation per step. The ``l1_penalty`` keeps
    the weights of uninformative n-grams at zero. Rows with a null URL or label are dropped. With no training examples,
    every URL gets a probability of 0.5.
    """
    valid_rows = (
        labelled.select("url", col("blocked").cast("boolean").cast("double"))
        .dropna()
        .distinct()
    )
    sample = valid_rows.orderBy(xxhash64("url", "blocked"), "url").limit(max_rows)
    # The bias is the weight of an extra bucket present in every URL. Its large feature value speeds up convergence.
    bias_feature = struct(
        lit(num_buckets).alias("bucket"), lit(_BIAS_VALUE).alias("value")
    )
    features = array_append(
        url_features(*parse_host_and_path("url"), num_buckets), bias_feature
    ).alias("features")
    with scratch_scope():
        examples = materialize(
            sample.select("blocked", features), "url-examples"
        ).coalesce(1)
        feature_sum = aggregate(
            "features", lit(0.0), lambda acc, feature: acc + feature["value"]
        )
        # Scale steps by a per-bucket bound on the loss curvature, so rare n-grams converge as fast as common ones.
        curvature = _sum_by_bucket(examples, feature_sum / 4)
        weights = lookahead = [0.0] * (num_buckets + 1)
        for step in range(num_steps if curvature else 0):
            new_weights = list(lookahead)
            error = UrlModel(lookahead).probability(col("features")) - col("blocked")
            for bucket, gradient in _sum_by_bucket(examples, error).items():
                unpenalised = lookahead[bucket] - gradient / curvature[bucket]
                new_weights[bucket] = math.copysign(
                    max(abs(unpenalised) - l1_penalty / curvature[bucket], 0),
                    unpenalised,
                )
            lookahead = [
                round(new + step / (step + 3) * (new - old), 6)
                for new, old in zip(new_weights, weights)
            ]
            weights = new_weights
    return UrlModel(
        [round(weight, 6) for weight in weights[:-1]],
        round(weights[-1] * _BIAS_VALUE, 6),
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` columns derived from each page's ``url``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, ``rule`` is null and the
    URL is blocked if the model's ``score`` exceeds ``block_threshold``. A null or malformed URL is scored with an empty
    host and path. Each row is classified independently, and existing columns with those five names are overwritten.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    verdicts = [when(col("rule") == rule.name, rule.verdict) for rule in sorted_rules]
    rule_matches = [when(rule.fits(host, path), rule.name) for rule in sorted_rules]
    return (
        pages.withColumns(dict(zip(("host", "path"), parse_host_and_path("url"))))
        .withColumn("rule", coalesce(*rule_matches, lit(None).cast("string")))
        .withColumn(
            "score", model.probability(url_features(host, path, len(model.weights)))
        )
        .withColumn(
            "verdict",
            coalesce(
                *verdicts, when(col("score") > block_threshold, BLOCK).otherwise(ALLOW)
            ),
        )
    )


def _sum_by_bucket(examples: DataFrame, factor: Column) -> dict[int, float]:
    """Sum feature value times ``factor`` over all examples, for each bucket that occurs."""
    exploded = examples.select(factor.alias("factor"), "features").select(
        "factor", inline("features")
    )
    return dict(
        exploded.groupBy("bucket").agg(F.sum(col("factor") * col("value"))).collect()
    )
