"""Train individual models or the full cascade on the labelled tickets."""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortdesk.functions.labels import class_index
from sortdesk.models.board import BoardTraining, Schedule
from sortdesk.models.svm import BOARD_COST, LEVEL_COST, SvmTask, fit_svms
from sortdesk.models.weights import CLASS_PAIRS
from sortdesk.operators import scoring
from sortdesk.operators.cross_validation import CrossValidation, tune_settings
from sortdesk.operators.encoding import embed_text
from sortdesk.plans import cascade, linear, training
from sortdesk.plans.backtest import backtest
from sortdesk.plans.desk import Desk
from sortdesk.plans.prediction import predict
from sortdesk.plans.pretrained import train_on_transformer
from sortdesk.queries.history import started_dashboard_history, started_run_history
from sortdesk.queries.tables import Tables
from sortdesk.schema import BOARDS, TRAIN, VALID
from sortdesk.session import checkpoint, limit_partition_size, scratch_folder
from sortdesk.sources.history import RunHistory
from sortdesk.sources.model_store import ModelStore

FINE_TUNING_SCHEDULE = Schedule(frozen_epochs=6, tuned_epochs=12)
QUARTER_STARTS = [date(2024, month, 1) for month in (1, 4, 7, 10)]


def _get_known_board_tickets(tables: Tables) -> DataFrame:
    return limit_partition_size(
        tables.cleaned_tickets().where(F.col("board").isin(*BOARDS))
    )


def _prepare_board_inputs(tables: Tables, schedule: Schedule) -> DataFrame:
    return checkpoint(
        _get_known_board_tickets(tables).select(
            "row_id", "board", cascade.board_input(tables.encoder, schedule)
        )
    )


def _train_board(tables: Tables, schedule: Schedule) -> DataFrame:
    inputs_df = _prepare_board_inputs(tables, schedule)
    trainer = BoardTraining(
        tables.spark, scratch_folder(tables.spark, "board"), schedule
    )
    subset = F.when(
        cascade.train_board(trainer, inputs_df, tables.encoder), VALID
    ).otherwise(TRAIN)
    predictions_df = scoring.with_board_prediction(
        inputs_df, scoring.board_scores_of_input(trainer.best_head())
    )
    return predictions_df.select(
        "row_id",
        "board",
        subset.alias("subset"),
        "board_predicted",
        "board_probability",
    )


def train_board_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the board network on the frozen encoder, then reload the best epoch and predict with it."""
    return _train_board(Tables(spark, data_dir), Schedule())


def tune_board_token_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train six epochs with the encoder frozen and twelve with trainable token vectors; predict with the best epoch."""
    return _train_board(Tables(spark, data_dir), FINE_TUNING_SCHEDULE)


def resume_board_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the board network for six epochs, resume for six more, and return the saved loss curve."""
    tables = Tables(spark, data_dir)
    inputs_df = _prepare_board_inputs(tables, Schedule())
    checkpoint_dir = scratch_folder(spark, "board")
    cascade.train_board(
        BoardTraining(spark, checkpoint_dir), inputs_df, tables.encoder, stop_after=6
    )
    resumed_trainer = BoardTraining(spark, checkpoint_dir)
    cascade.train_board(resumed_trainer, inputs_df, tables.encoder)
    return (
        resumed_trainer.loss_curve()
        .withColumn("epoch", F.col("epoch").cast("int"))
        .drop("step")
    )


def train_board_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear board model and return its coefficients and objective, one row per pair of boards."""
    tables = Tables(spark, data_dir)
    features = embed_text("combined_text", tables.encoder).alias("features")
    features_df = checkpoint(_get_known_board_tickets(tables).select("board", features))
    fit_result = fit_svms(
        features_df, {"board": SvmTask(class_index("board", "board"), BOARD_COST)}
    )["board"]
    pair_columns = {
        "board_low": pa.array((BOARDS[low] for low, _ in CLASS_PAIRS), pa.int32()),
        "board_high": pa.array((BOARDS[high] for _, high in CLASS_PAIRS), pa.int32()),
        "pair_rows": fit_result.pair_rows,
        "weights": fit_result.model.weights.tolist(),
        "bias": fit_result.model.bias.tolist(),
        "objective": fit_result.objectives,
    }
    return spark.createDataFrame(pa.table(pair_columns))


def _prepare_level_features(tables: Tables) -> DataFrame:
    features_df = tables.with_features(limit_partition_size(tables.cleaned_tickets()))
    return checkpoint(features_df.select("row_id", "severity", "impact", "features"))


def _train_level(tables: Tables, target: str) -> DataFrame:
    labelled_df = (
        _prepare_level_features(tables)
        .withColumn("actual", class_index(target, target))
        .where("actual IS NOT NULL")
    )
    store = ModelStore(tables.spark, scratch_folder(tables.spark, "models"))
    store.save_svm(
        target,
        fit_svms(labelled_df, {target: SvmTask(F.col("actual"), LEVEL_COST)})[
            target
        ].model,
    )
    return scoring.with_level_predictions(
        labelled_df, {target: store.load_svm(target)}
    ).select(
        "row_id",
        "actual",
        *scoring.margin_columns(target),
        *scoring.probability_columns(target),
        F.col(f"{target}_predicted").alias("predicted"),
    )


def train_severity_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the linear severity model, and return the reloaded model's in-sample results."""
    return _train_level(Tables(spark, data_dir), "severity")


def train_impact_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the linear impact model, and return the reloaded model's in-sample results."""
    return _train_level(Tables(spark, data_dir), "impact")


def cross_validate_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold and mean five-fold cross-validation scores for the severity and impact models."""
    cv = CrossValidation(
        _prepare_level_features(Tables(spark, data_dir)).withColumn(
            "subset", F.lit(TRAIN)
        ),
        [TRAIN],
    )
    scores_df = cv.fold_scores(fit_svms(cv.rows, cv.tasks))
    return scores_df.drop("subset", "f1_micro", "mean_f1_micro")


def tune_svm_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity model's held-out scores for a grid of three token limits and two costs."""
    tables = Tables(spark, data_dir)
    board_head = tables.bundle_in_use.board
    return tune_settings(
        tables.cleaned_tickets(),
        tables.encoder,
        board_head,
        "severity",
        [5, 100, 512],
        [LEVEL_COST, 1],
    )


def train_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the cascade on all usable tickets, save it and return its in-sample predictions."""
    tables = Tables(spark, data_dir)
    return training.train(tables.new_desk(), tables.path("tickets"), "mod1").predictions


def train_transformer_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the cascade on 80% of the tickets using the transformer in ``transformer_files``, then score them all."""
    tables = Tables(spark, data_dir)
    desk = Desk(spark, tables.cleaner, None, scratch_folder(spark, "desk"))
    return train_on_transformer(
        desk, tables.path("tickets"), *tables.transformer_files(), "transformer"
    )


def _desk_with_run_history(tables: Tables) -> Desk:
    desk = tables.new_desk()
    started_run_history(tables, desk.path("run_history"))
    return desk


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the tickets, record the run and return its row in the metrics history."""
    tables = Tables(spark, data_dir)
    return training.evaluate(
        _desk_with_run_history(tables), tables.path("tickets"), "Train_Test_1"
    )


def evaluate_corrected_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate with the corrected cleaning rules, reporting the saved models' held-out test scores."""
    tables = Tables(spark, data_dir)
    desk = _desk_with_run_history(tables).with_rules(corrected=True)
    return training.evaluate(
        desk, tables.path("tickets"), "corrected_rules", held_out_scores=True
    )


def evaluate_refit_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the release workflow: record test scores, refit on all tickets, then score the new tickets."""
    tables = Tables(spark, data_dir)
    model_name = "release"
    desk = _desk_with_run_history(tables)
    training.release(desk, tables.path("tickets"), model_name)
    trained_rows = F.lit(desk.models.load(model_name).trained_rows).cast("bigint")
    return predict(desk, tables.path("new_tickets"), model_name).withColumn(
        "trained_rows", trained_rows
    )


def dashboard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the all-linear cascade, append the run to the dashboard history and return its row."""
    tables = Tables(spark, data_dir)
    desk = tables.new_desk()
    started_dashboard_history(tables, desk.path("dashboard_history"))
    return linear.dashboard_run(desk, tables.path("tickets"), "Train_Test")


def continue_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append an evaluation run and a dashboard run to their single-file CSV histories, and read both files back.

    The metrics file has its columns in reverse order, so the new row must be aligned by column name.
    """
    tables = Tables(spark, data_dir)
    desk = tables.new_desk()
    previous_runs_df = tables.read("run_history")
    metrics_history = RunHistory(spark, desk.path("metrics.csv"))
    metrics_history.append(previous_runs_df.select(previous_runs_df.columns[::-1]))
    dashboard_history = started_dashboard_history(tables, desk.path("dashboard.csv"))
    shared_split = cascade.SharedSplit(desk, tables.path("tickets"))
    training.evaluate(
        desk, shared_split, "Train_Test_1", history_path=metrics_history.path
    )
    linear.dashboard_run(
        desk, shared_split, "Train_Test", history_path=dashboard_history.path
    )
    metrics_df = metrics_history.read().select(F.lit("metrics").alias("history"), "*")
    dashboard_df = dashboard_history.read().select(
        F.lit("dashboard").alias("history"), "*"
    )
    return metrics_df.unionByName(dashboard_df, allowMissingColumns=True)


def backtest_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a cascade at the start of each quarter of 2024 and evaluate it on that quarter and all later ones."""
    tables = Tables(spark, data_dir)
    return backtest(tables.new_desk(), tables.path("tickets"), QUARTER_STARTS)


def ten_fold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-linear cascade's ten-fold scores for impact and severity, and held-out scores for board."""
    tables = Tables(spark, data_dir)
    return linear.fold_report(tables.new_desk(), tables.path("tickets"), k=10).scores
