"""URL filtering with explicit rules and a fallback n-gram classifier, both evaluated as native Spark expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortdesk.functions.expressions import if_else, nested_literal, let
from sortdesk.llm.support.text import url_host, url_path
from sortdesk.schema import InputError

ALLOW, BLOCK = "allow", "block"
# Rules are compiled into the query plan, so larger rule sets are rejected.
MAX_RULES = 2000
NGRAM_LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise InputError(
                f"a rule needs a lower-case host, and {ALLOW!r} or {BLOCK!r} as its verdict"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlClassifier:
    """Logistic regression on the distinct hashed character n-grams of a URL's host and path."""

    weights: list[float]
    intercept: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        num_features: int = 1 << 15,
        reg_param: float = 0.0005,
    ) -> Self:
        """Train on the ``url`` and boolean ``blocked`` columns, ignoring rows where either is null.

        Training uses Spark ML, so it scales to any input size. The input must contain both classes.
        """
        valid_df = labelled_df.where("url IS NOT NULL AND blocked IS NOT NULL")
        if not all(
            valid_df.agg(F.bool_or("blocked"), F.bool_or(~F.col("blocked"))).first()
        ):
            raise InputError("the labelled URLs must include blocked and allowed ones")
        ngrams = _ngram_hashes(url_host("url"), url_path("url")).alias("grams")
        examples_df = valid_df.select(
            ngrams, F.col("blocked").cast("double").alias("label")
        )
        train_df = HashingTF(
            numFeatures=num_features, inputCol="grams", outputCol="features"
        ).transform(examples_df)
        model = LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=60, tol=1e-4
        ).fit(train_df)
        return cls(
            model.coefficients.toArray().round(6).tolist(), round(model.intercept, 6)
        )

    def probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL should be blocked. For longs, SQL ``hash`` matches ``HashingTF``'s hash."""
        weights = nested_literal(self.weights, "array<double>")
        margin = F.aggregate(
            _ngram_hashes(host, path),
            F.lit(self.intercept),
            lambda acc, ngram: acc
            + F.get(weights, F.pmod(F.hash(ngram), len(self.weights))),
        )
        return 1 / (1 + F.exp(-margin))

    def precision_and_recall(
        self, labelled_df: DataFrame, threshold: float = 0.5
    ) -> tuple[float | None, float | None]:
        """Return precision and recall for the blocked class. Use held-out sites, labelled as for :meth:`fit`."""
        predicted = self.probability(url_host("url"), url_path("url")) > threshold
        actual = F.col("blocked")
        scored_df = labelled_df.where(actual.isNotNull()).select(
            actual, predicted.alias("predicted")
        )
        true_positives = F.count_if(actual & F.col("predicted"))
        return tuple(
            scored_df.agg(
                *(
                    F.try_divide(true_positives, F.count_if(name))
                    for name in ("predicted", "blocked")
                )
            ).first()
        )


def filter_urls(
    df: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each ``url``, without a shuffle.

    The longest matching rule takes precedence; ties go to the longer host, then to the blocking rule. If no rule
    matches, ``rule`` is null and the URL is blocked when its probability exceeds ``threshold``. A null URL, or one
    without ``://``, has an empty host and path and gets the classifier's base rate. URLs are never truncated for
    scoring. All rows are preserved, including duplicates, and empty input gives empty output. Existing columns
    with the same names as the added ones are replaced.
    """
    if len(rules) > MAX_RULES:
        raise InputError(
            f"at most {MAX_RULES:,} rules can be applied at once, not {len(rules):,}"
        )
    host, path = F.col("host"), F.col("path")
    ranked = sorted(
        rules,
        key=lambda rule: (-len(rule.name), -len(rule.host), rule.verdict != BLOCK),
    )
    rule_name = F.coalesce(
        *(F.when(rule.fits(host, path), rule.name) for rule in ranked),
        F.lit(None).cast("string"),
    )
    classifier_verdict = if_else(
        F.col("block_probability") > threshold, F.lit(BLOCK), F.lit(ALLOW)
    )
    verdict = F.coalesce(
        *(F.when(rule.fits(host, path), rule.verdict) for rule in ranked),
        classifier_verdict,
    )
    parsed_df = df.drop("host", "path", "block_probability", "rule", "verdict").select(
        "*", url_host("url").alias("host"), url_path("url").alias("path")
    )
    scored_df = parsed_df.select(
        "*", classifier.probability(host, path).alias("block_probability")
    )
    return scored_df.select("*", rule_name.alias("rule"), verdict.alias("verdict"))


def _ngram_hashes(host: Column, path: Column) -> Column:
    """Return the distinct 64-bit hashes of all character n-grams, with separate namespaces for host and path.

    Both strings are padded with spaces and runs of non-letters collapse to a single space, so n-grams capture
    word boundaries and distinguish a whole word from a substring of another word.
    """

    def to_char_array(url_part: Column) -> Column:
        return F.split(
            F.regexp_replace(
                F.concat(F.lit(" "), F.lower(url_part), F.lit(" ")), r"\P{L}+", " "
            ),
            "",
        )

    def hash_ngrams(namespace: str, chars: Column) -> Column:
        def hashes_at(i: Column) -> Column:
            return F.array(
                *(
                    F.xxhash64(F.lit(namespace), F.slice(chars, i + 1, length))
                    for length in NGRAM_LENGTHS
                )
            )

        return F.flatten(
            F.transform(
                F.slice(chars, min(NGRAM_LENGTHS), F.size(chars)),
                lambda _, i: hashes_at(i),
            )
        )

    # Slicing a character array costs the same at any offset, whereas substring would rescan a long URL from the start.
    host_hashes = let(to_char_array(host), lambda chars: hash_ngrams("host", chars))
    path_hashes = let(to_char_array(path), lambda chars: hash_ngrams("path", chars))
    return F.array_union(host_hashes, path_hashes)
