"""Class-weighted one-vs-one linear SVMs, with any number of models trained in shared Spark passes.

Each class pair minimises ``|w|^2 / 2 + C * sum(weight * max(0, 1 - y * (w.x + b)))``.

Cross-validating two targets takes dozens of such fits. ``LinearSVC`` would scan the data about
a hundred times for each; here all fits share each scan, and only a few scans are needed. The hinge
loss is smoothed to a softplus whose temperature is halved as Newton's method converges (Lee and
Mangasarian, "SSVM: A Smooth Support Vector Machine", 2001). The same sums give a feasible
point of the dual problem, so the duality gap bounds how far a fit is from the minimum.
Fits are initialised from the feature moments; see :mod:`sortdesk.models.warm_start`.

The Hessian grows quadratically with the feature dimension. With high-dimensional features, a scan still
computes every pair's gradient, but only a few pairs' Hessians; the others take quasi-Newton steps.
"""

import math
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortdesk.models.arrays import to_matrix
from sortdesk.models.passes import passes_in_place, passes_over
from sortdesk.models.warm_start import Census, sum_moments, with_ones
from sortdesk.models.weights import CLASS_PAIRS, PairwiseSvm
from sortdesk.schema import InputError

BOARD_COST = 1.0
LEVEL_COST = 0.06

MAX_PASSES = 300
# A warm start is already near the minimum, so it can skip the first annealing step.
WARM_START_TEMPERATURE = 0.5
# Byte budget for the Hessians a Spark task returns per pass. Beyond it, the pairs' Hessians are computed in rotation.
MAX_SUM_BYTES = 16 << 20
# Computing a pair's sums reads the same rows five times, so chunks are kept small enough to fit in the CPU cache.
ROWS_PER_CHUNK = 1024


class SvmTask(NamedTuple):
    """One three-class model to fit. ``label`` is 0, 1 or 2, or null for rows to exclude."""

    label: Column
    cost: float
    features: str = "features"


class SvmFit(NamedTuple):
    """A fitted model, the row count and final objective of each class pair, and the number of scans used."""

    model: PairwiseSvm
    pair_rows: tuple[int, ...]
    objectives: tuple[float, ...]
    scans: int

    @property
    def rows(self) -> int:
        """The number of training rows; each belongs to two class pairs."""
        return sum(self.pair_rows) // 2


class _PairEvalRequest(NamedTuple):
    """The inputs a Spark task needs to evaluate one class pair's loss and derivatives at one point."""

    task_no: int
    features: str
    classes: tuple[int, int]
    row_costs: tuple[float, float]
    point: np.ndarray
    temperature: float
    wants_curvature: bool = True


def _sums_dtype(num_params: int) -> np.dtype:
    """Return the dtype of one class pair's cost-weighted sums; ``num_params`` counts the weights and the bias."""
    return np.dtype(
        [
            ("hinge", "f8"),
            ("smooth", "f8"),
            ("smooth_when_cooler", "f8"),
            ("smoothing_gap", "f8"),
            ("pull_by_class", "f8", (2, num_params)),
            ("drift", "f8", num_params),
            ("bend", "f8"),
        ]
    )


def _accumulate_class_sums(
    sums: np.void,
    hessian: np.ndarray | None,
    probe: _PairEvalRequest,
    side: int,
    x: np.ndarray,
) -> None:
    """Add rows of the pair's lower (``side`` 0) or higher class to ``sums`` and, if given, ``hessian``."""
    sign = 1 - 2 * side
    cost = probe.row_costs[side]
    temperature = probe.temperature
    slack = 1 - sign * (x @ probe.point)
    hinge = np.maximum(slack, 0).sum()
    exp_term = np.exp(-np.minimum(np.abs(slack) / temperature, 200))
    first_derivative = np.where(slack > 0, 1, exp_term) / (1 + exp_term)
    second_derivative = exp_term / np.square(1 + exp_term) / temperature
    sums["hinge"] += cost * hinge
    sums["smooth"] += cost * (hinge + temperature * np.log1p(exp_term).sum())
    sums["smooth_when_cooler"] += cost * (
        hinge + temperature / 2 * np.log1p(np.square(exp_term)).sum()
    )
    sums["smoothing_gap"] += cost * (hinge - first_derivative @ slack)
    sums["pull_by_class"][side] += cost * (first_derivative @ x)
    sums["drift"] += sign * cost * ((second_derivative * slack) @ x)
    sums["bend"] += cost * second_derivative.sum()
    if hessian is not None:
        weighted_x = x * np.sqrt(cost * second_derivative)[:, None]
        hessian += weighted_x.T @ weighted_x


def _unpack_sums(
    probes: Sequence[_PairEvalRequest], flat_sums: np.ndarray
) -> list[tuple[np.void, np.ndarray | None]]:
    """Return each probe's sums and Hessian as views into a pass's flat result, which stores the Hessians last."""
    num_params = len(probes[0].point)
    sums = np.frombuffer(flat_sums, _sums_dtype(num_params), len(probes))
    hessians = iter(
        flat_sums[sums.nbytes // flat_sums.itemsize :].reshape(
            -1, num_params, num_params
        )
    )
    return [
        (pair_sums, next(hessians) if probe.wants_curvature else None)
        for probe, pair_sums in zip(probes, sums)
    ]


def _compute_partition_sums(
    probes: Sequence[_PairEvalRequest], batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Compute one partition's sums for all probes as a flat array."""
    num_params = len(probes[0].point)
    flat_sums = np.zeros(
        sum(
            _sums_dtype(num_params).itemsize // 8
            + probe.wants_curvature * num_params**2
            for probe in probes
        )
    )
    accumulators = _unpack_sums(probes, flat_sums)
    for batch in batches:
        labels = to_matrix(batch["labels"], np.int32)
        inputs = {
            name: with_ones(batch[name])
            for name in {probe.features for probe in probes}
        }
        for (task_index, feature_col), pairs in groupby(
            zip(probes, accumulators), lambda item: item[0][:2]
        ):
            pairs = list(pairs)
            for label, x in _iter_class_chunks(
                inputs[feature_col], labels[:, task_index]
            ):
                for probe, (sums, hessian) in pairs:
                    if label in probe.classes:
                        _accumulate_class_sums(
                            sums, hessian, probe, probe.classes.index(label), x
                        )
    return flat_sums


def _iter_class_chunks(
    inputs: np.ndarray, labels: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    for label in range(3):
        row_indices = np.flatnonzero(labels == label)
        for start in range(0, len(row_indices), ROWS_PER_CHUNK):
            yield label, inputs.take(
                row_indices[start : start + ROWS_PER_CHUNK], axis=0
            )


class _LossDerivatives(NamedTuple):
    """The smoothed loss's gradient, Hessian (``curvature``) and sum of per-row second derivatives (``bend``)."""

    gradient: np.ndarray
    curvature: np.ndarray
    bend: float

    def curvature_at(
        self,
        gradient: np.ndarray,
        second_derivative_sum: float,
        step: np.ndarray | None,
    ) -> np.ndarray:
        """Estimate the Hessian at a new point: rescale it, then apply a BFGS update if the ``step`` to it is given."""
        estimate = self.curvature * (second_derivative_sum / self.bend)
        if step is not None:
            predicted = estimate @ step
            observed = gradient - self.gradient
            if min(predicted @ step, observed @ step) > 1e-9 * (step @ step):
                estimate += np.outer(observed, observed / (observed @ step)) - np.outer(
                    predicted, predicted / (predicted @ step)
                )
        return estimate


@dataclass
class _PairSolver:
    """Newton solver state for one class pair, tracking the primal upper bound and the dual lower bound."""

    probe: _PairEvalRequest
    tolerance: float
    best_point: np.ndarray
    anchor: np.ndarray
    anchor_value: float = np.inf
    objective: float = np.inf
    lower_bound: float = 0.0
    just_cooled: bool = False
    passes: int = 0
    shape: _LossDerivatives | None = None
    measured_in: int = 0

    @property
    def finished(self) -> bool:
        return self.objective <= self.lower_bound * (1 + self.tolerance)

    def advance(
        self,
        sums: np.void,
        loss_hessian: np.ndarray | None,
        template: _LossDerivatives | None,
    ) -> None:
        """Update the solver with the sums for the current probe and choose the next point to evaluate.

        A missing ``loss_hessian`` is estimated from the last accepted point or, initially, another pair's ``template``.
        """
        self.passes += 1
        point = self.probe.point
        temperature = self.probe.temperature
        penalty = point[:-1] @ point[:-1] / 2
        if penalty + sums["hinge"] < self.objective:
            self.objective, self.best_point = float(penalty + sums["hinge"]), point
        self.lower_bound = max(
            self.lower_bound, _dual_objective(*sums["pull_by_class"])
        )

        if penalty + sums["smooth"] > self.anchor_value:
            self._retreat()
            return

        loss_gradient = -np.subtract(*sums["pull_by_class"])
        if loss_hessian is None:
            # Skip the BFGS update after annealing: gradients at different temperatures belong to different functions.
            last_step = (
                point - self.anchor if self.shape and not self.just_cooled else None
            )
            loss_hessian = (self.shape or template).curvature_at(
                loss_gradient, sums["bend"], last_step
            )
        else:
            self.measured_in = self.passes
        self.shape = _LossDerivatives(loss_gradient, loss_hessian, sums["bend"])

        # The bias is not regularised, so a small damping term keeps the system non-singular.
        gradient = np.append(point[:-1], 0) + loss_gradient
        diagonal = (
            np.append(np.ones(len(point) - 1), 1e-9) + 1e-12 * loss_hessian.diagonal()
        )
        hessian = loss_hessian + np.diag(diagonal)
        step, annealing_correction = np.linalg.solve(
            hessian, np.column_stack([-gradient, sums["drift"]])
        ).T
        # Lower the temperature once smoothing error, rather than suboptimality, dominates the duality gap.
        # An estimated Hessian can greatly understate suboptimality, and annealing too early slows all later steps.
        suboptimality = (
            -(2.5 if self.measured_in == self.passes else 200) * gradient @ step
        )
        self.just_cooled = sums["smoothing_gap"] > max(
            suboptimality, 0.7 * self.tolerance * self.objective
        )
        if self.just_cooled:
            step = step + annealing_correction / 2
            temperature = temperature / 2
        self.anchor = point
        self.anchor_value = (
            penalty + sums["smooth_when_cooler" if self.just_cooled else "smooth"]
        )
        self.probe = self.probe._replace(point=point + step, temperature=temperature)

    def _retreat(self) -> None:
        """Backtrack after an overshoot. An annealing step may not be a descent direction, so it is fully reverted."""
        if self.just_cooled:
            point, self.anchor_value = self.anchor, np.inf
        else:
            point = self.anchor + (self.probe.point - self.anchor) / 3
        self.probe = self.probe._replace(point=point)


def _dual_objective(low_class_sums: np.ndarray, high_class_sums: np.ndarray) -> float:
    """Return the dual objective after scaling both classes' multipliers down to the same total."""
    total = min(low_class_sums[-1], high_class_sums[-1])
    direction = (
        low_class_sums / low_class_sums[-1] - high_class_sums / high_class_sums[-1]
    )
    squared_norm = direction @ direction
    if total * squared_norm > 2:
        total = 2 / squared_norm
    return 2 * total - total**2 * squared_norm / 2


def fit_svms(
    rows: DataFrame,
    tasks: Mapping[Hashable, SvmTask],
    tolerance: float = 0.01,
    *,
    warm_start: bool = True,
    in_place: bool = False,
) -> dict[Hashable, SvmFit]:
    """Fit every task, solving each class pair to within a relative ``tolerance`` of its minimum objective.

    Each row has weight ``n / (3 * class_count)``, counted over the task's own rows. All feature
    columns must have the same dimension. Raises :class:`InputError` if a task is missing a class.
    Without ``warm_start``, weights are initialised to zero and need more scans to reach the same bound.
    With ``in_place``, cached rows are not spilled to disk.
    """
    if not all(task.cost > 0 for task in tasks.values()):
        raise InputError("the cost of an SVM must be positive")
    labels = F.array(*(F.coalesce(task.label, F.lit(-1)) for task in tasks.values()))
    feature_cols = [task.features for task in tasks.values()]
    open_passes = passes_in_place if in_place else passes_over
    with open_passes(
        rows.select(labels.alias("labels"), *sorted(set(feature_cols)))
    ) as run_pass:
        task_stats = dict(
            zip(
                tasks,
                Census.per_task(
                    feature_cols,
                    _require_finite(run_pass(partial(sum_moments, feature_cols))),
                ),
            )
        )
        for key, stats in task_stats.items():
            if not stats.counts.all():
                raise InputError(
                    f"cannot fit {key}: a class has no ticket (class sizes {stats.counts.tolist()})"
                )
        solvers = {
            key: _init_solvers(i, tasks[key], task_stats[key], tolerance, warm_start)
            for i, key in enumerate(tasks)
        }

        hessians_per_pass = max(1, MAX_SUM_BYTES // (8 * stats.size**2))
        passes_per_rotation = math.ceil(
            len(tasks) * len(CLASS_PAIRS) / hessians_per_pass
        )
        while active_solvers := [
            s
            for pair_solvers in solvers.values()
            for s in pair_solvers
            if not s.finished
        ]:
            if active_solvers[0].passes >= MAX_PASSES * passes_per_rotation:
                raise RuntimeError(
                    f"an SVM fit did not come within {tolerance:.1%} of its minimum"
                )
            stalest_indices = np.argsort(
                [solver.measured_in for solver in active_solvers], stable=True
            )[:hessians_per_pass]
            probes = [
                solver.probe._replace(wants_curvature=i in stalest_indices)
                for i, solver in enumerate(active_solvers)
            ]
            flat_sums = _require_finite(
                run_pass(partial(_compute_partition_sums, probes))
            )
            for solver, (sums, hessian) in zip(
                active_solvers, _unpack_sums(probes, flat_sums)
            ):
                solver.advance(sums, hessian, template=active_solvers[0].shape)
    return {key: _build_svm_fit(solvers[key], task_stats[key].counts) for key in tasks}


def _require_finite(sums: np.ndarray) -> np.ndarray:
    if not np.isfinite(sums).all():
        raise InputError("features must be finite numbers")
    return sums


def _init_solvers(
    task_index: int, task: SvmTask, stats: Census, tolerance: float, warm_start: bool
) -> list[_PairSolver]:
    costs = task.cost * stats.counts.sum() / (3 * stats.counts)

    def build_solver(pair: tuple[int, int]) -> _PairSolver:
        point = (
            stats.starting_point(pair, task.cost, WARM_START_TEMPERATURE)
            if warm_start
            else np.zeros(stats.size)
        )
        probe = _PairEvalRequest(
            task_index,
            task.features,
            pair,
            tuple(costs[list(pair)]),
            point,
            WARM_START_TEMPERATURE if warm_start else 1.0,
        )
        initial_derivatives = (
            _LossDerivatives(np.zeros(stats.size), stats.curvature(pair), bend=1.0)
            if warm_start
            else None
        )
        return _PairSolver(
            probe, tolerance, best_point=point, anchor=point, shape=initial_derivatives
        )

    return list(map(build_solver, CLASS_PAIRS))


def _build_svm_fit(solvers: Sequence[_PairSolver], class_counts: np.ndarray) -> SvmFit:
    points = np.array([solver.best_point for solver in solvers])
    return SvmFit(
        PairwiseSvm(points[:, :-1], points[:, -1]),
        pair_rows=tuple(int(class_counts[i] + class_counts[j]) for i, j in CLASS_PAIRS),
        objectives=tuple(solver.objective for solver in solvers),
        scans=1 + max(solver.passes for solver in solvers),
    )
