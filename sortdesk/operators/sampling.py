"""Exact-size splits, stratified folds and class weights.

Splits and folds depend only on the unique ``row_id`` values, not on partitioning or row order.
Both are returned as column expressions on ``row_id``, so the tickets themselves are never shuffled.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortdesk.operators.ranking import with_position
from sortdesk.schema import CLASSES, TARGETS, TEST, TRAIN, InputError
from sortdesk.session import collect_small

TRAIN_SHARE, SPLIT_SEED = 0.8, 1
VALIDATION_SHARE, VALIDATION_SEED = 0.1, 42

MAX_STRATA = 1_000

_HISTOGRAM_BITS = 10
# A hash bucket with at most this many rows is sorted directly instead of being subdivided.
_MAX_SORT_ROWS = 20_000


def parse_fraction(share: float) -> Fraction:
    """Convert a share to its exact decimal fraction, so that 0.29 of 100 rows is 29 rather than 28."""
    if not 0 < share < 1:
        raise InputError(f"a share must lie between 0 and 1, not {share}")
    return Fraction(str(share))


def exact_sample_condition(
    rows: DataFrame,
    sample_size: Callable[[int], int],
    seed: int,
    max_sort_rows: int = _MAX_SORT_ROWS,
) -> Column:
    """Return a predicate that selects a random sample of exactly ``sample_size(n)`` of the ``n`` rows.

    Rows are ordered by a seeded hash of ``row_id``. The hash is one-to-one on 64-bit integers,
    so there are no ties. Histograms over successively longer hash prefixes locate the cutoff value.
    """
    row_hash = F.xxhash64(F.lit(seed).cast("bigint"), F.col("row_id").cast("bigint"))
    candidates = rows.select(row_hash.alias("draw"))
    remaining = None
    for shift in range(64 - _HISTOGRAM_BITS, 0, -_HISTOGRAM_BITS):
        hash_prefix = F.shiftright("draw", shift)
        histogram = sorted(candidates.groupBy(hash_prefix).count().collect())
        if remaining is None:
            remaining = sample_size(sum(count for _, count in histogram))
            if remaining == 0:
                return F.lit(False)
        for bucket, count in histogram:
            if remaining <= count:
                break
            remaining -= count
        candidates = candidates.where(hash_prefix == bucket)
        if count <= max_sort_rows:
            break
    return row_hash <= candidates.orderBy("draw").offset(remaining - 1).first().draw


def train_test_subset(
    rows: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SPLIT_SEED
) -> Column:
    """Return a column that is ``Train`` for exactly ``floor(train_share * n)`` rows and ``Test`` for the rest."""
    fraction = parse_fraction(train_share)
    return F.when(
        exact_sample_condition(rows, lambda n: math.floor(fraction * n), seed), TRAIN
    ).otherwise(TEST)


def with_subset(
    rows: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a ``subset`` column computed by :func:`train_test_subset`."""
    return rows.withColumn("subset", train_test_subset(rows, train_share, seed))


def holdout_condition(
    rows: DataFrame, share: float = VALIDATION_SHARE, seed: int = VALIDATION_SEED
) -> Column:
    """Return a predicate that selects exactly ``ceil(share * n)`` rows."""
    fraction = parse_fraction(share)
    return exact_sample_condition(rows, lambda n: math.ceil(fraction * n), seed)


def unpivot_known_labels(
    rows: DataFrame, targets: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot the targets into ``id_columns``, ``target`` and ``label``, keeping only labels that are known classes."""
    is_known = " OR ".join(
        f"target = '{target}' AND label IN {CLASSES[target]}" for target in targets
    )
    return rows.unpivot(list(id_columns), list(targets), "target", "label").where(
        is_known
    )


def class_weights(rows: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Return each observed class with its row count and a balanced weight that equalizes the class totals."""
    target_window = Window.partitionBy("target")
    return (
        unpivot_known_labels(rows, targets)
        .groupBy("target", "label")
        .agg(F.count("*").alias("n"))
        .select(
            "target",
            "label",
            (F.row_number().over(target_window.orderBy("label")) - 1).alias(
                "class_index"
            ),
            "n",
            (
                F.sum("n").over(target_window)
                / (F.count("*").over(target_window) * F.col("n"))
            ).alias("weight"),
        )
    )


class StratifiedFolds:
    """Stratified k-fold assignment that preserves each target's class proportions, without shuffling.

    Classes are ordered by their first ``row_id`` and their row counts are allocated to the folds
    round-robin, which sets a quota per class and fold. Each class's rows then fill these quotas
    in ``row_id`` order. ``population`` is a low-cardinality integer SQL expression; folds are
    assigned independently for each of its values.
    """

    def __init__(
        self, rows: DataFrame, targets: Sequence[str], population: str = "0"
    ) -> None:
        self._targets = targets
        self._population = population
        stratum_keys = ["population", "target", "label"]
        labels = unpivot_known_labels(
            rows.withColumn("population", F.expr(population)),
            targets,
            "row_id",
            "population",
        )
        self._ranked = with_position(labels, *stratum_keys, "row_id")
        class_stats = self._ranked.groupBy(*stratum_keys).agg(
            F.min("row_id").alias("first_row"),
            F.min("position").alias("front"),
            F.count("*").alias("size"),
        )
        self._classes = (
            collect_small(class_stats, MAX_STRATA, "the list of classes")
            .sort_by("first_row")
            .to_pylist()
        )

    def assignments(self, *fold_counts: int) -> DataFrame:
        """Return ``row_id``, ``target``, ``label`` and ``fold_<k>`` for every label that is a known class."""

        def fold_sql(k: int) -> str:
            fold_starts = sorted(self._fronts(k).items(), reverse=True)
            return (
                _case_when_sql(
                    (f"position >= {start}", fold) for start, fold in fold_starts
                )
                + f" AS fold_{k}"
            )

        return self._ranked.selectExpr(
            "row_id", "target", "label", *map(fold_sql, fold_counts)
        )

    def columns(self, k: int) -> dict[str, Column]:
        """Return each target's fold as an expression on the original rows; null where the label is not a known class."""
        fold_starts = self._fronts(k)
        cases = {target: [] for target in self._targets}
        # Collects one row per class and fold; within a class, each fold is a row_id range.
        first_rows = self._ranked.where(
            F.col("position").isin(list(fold_starts))
        ).collect()
        for row in sorted(first_rows, key=lambda row: -row.position):
            stratum_filter = (
                f"{self._population} = {row.population} AND {row.target} = {row.label}"
            )
            cases[row.target].append(
                (
                    f"{stratum_filter} AND row_id >= {row.row_id}",
                    fold_starts[row.position],
                )
            )
        return {
            target: F.expr(_case_when_sql(cases[target])) for target in self._targets
        }

    def _fronts(self, k: int) -> dict[int, int]:
        """Map the start position of each fold within each stratum to its fold index."""
        fold_starts, assigned_counts = {}, Counter()
        for stratum in self._classes:
            group_key = (stratum["population"], stratum["target"])
            position = stratum["front"]
            for fold in range(k):
                if quota := len(
                    range((fold - assigned_counts[group_key]) % k, stratum["size"], k)
                ):
                    fold_starts[position] = fold
                    position += quota
            assigned_counts[group_key] += stratum["size"]
        return fold_starts


def _case_when_sql(cases: Iterable[tuple[str, int]]) -> str:
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in cases)
    return f"CASE {branches} END" if branches else "int(NULL)"
