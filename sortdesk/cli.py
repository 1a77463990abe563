"""Train, evaluate and apply the ticket classifiers from the command line."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from sortdesk.functions.phrases import SitePhrases
from sortdesk.models.board import Schedule
from sortdesk.models.encoder import Encoder, MeanEncoder
from sortdesk.operators.cleaning import Cleaner
from sortdesk.operators.encoding import load_transformer
from sortdesk.operators.name_leaks import find_leaked_names
from sortdesk.operators.sampling import TRAIN_SHARE
from sortdesk.plans import linear, training
from sortdesk.plans.cascade import Settings
from sortdesk.plans.desk import Desk
from sortdesk.plans.prediction import Predictor, predict
from sortdesk.plans.pretrained import TRANSFORMER_SCHEDULE
from sortdesk.schema import MESSAGE_SCHEMA, InputError
from sortdesk.session import build_session
from sortdesk.sources.exports import write_error_reports, validate_files
from sortdesk.sources.history import LOSSLESS_CSV_OPTIONS
from sortdesk.sources.tickets import load_tickets, with_row_id
from sortdesk.streaming.ingest import ExportIngest
from sortdesk.streaming.runner import read_parquet_stream
from sortdesk.streaming.tickets import BoardWorkload, CurrentPredictions, PredictionLog

STREAMS = {
    "log": PredictionLog,
    "current": CurrentPredictions,
    "workload": BoardWorkload,
}


def _load_encoder(spark: SparkSession, args: argparse.Namespace) -> Encoder | None:
    if args.vocabulary:
        return MeanEncoder.from_table(spark.read.parquet(args.vocabulary))
    if not args.transformer and args.run not in (_predict, _watch):
        raise InputError("training needs --vocabulary or --transformer")
    return args.transformer and load_transformer(spark, *args.transformer)


def _cleaner(spark: SparkSession, args: argparse.Namespace) -> Cleaner:
    phrases = (
        SitePhrases.from_table(spark.read.parquet(args.phrases))
        if args.phrases
        else SitePhrases()
    )
    return Cleaner(phrases, getattr(args, "corrected", False))


def _build_desk(spark: SparkSession, args: argparse.Namespace) -> Desk:
    return Desk(spark, _cleaner(spark, args), _load_encoder(spark, args), args.desk)


def _build_settings(args: argparse.Namespace) -> Settings:
    given = {"frozen_epochs": args.epochs, "dropout": args.dropout, "rate": args.rate}
    usual = replace(
        TRANSFORMER_SCHEDULE if args.transformer else Schedule(),
        tuned_epochs=args.tuned_epochs,
    )
    schedule = replace(
        usual, **{name: value for name, value in given.items() if value is not None}
    )
    return Settings(schedule, args.token_limit, args.cost, args.resume_folder)


def _print_summary(summary: DataFrame) -> None:
    print(json.dumps(summary.first().asDict(), indent=2))


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tell for each export file whether it can be used for training, for scoring or not at all."""
    validate_files(spark, args.exports).write.csv(
        args.output, header=True, **LOSSLESS_CSV_OPTIONS
    )


def _write_result_and_problems(
    result: DataFrame, problems: dict[str, DataFrame], output: str
) -> None:
    result.write.parquet(output)
    write_error_reports({f"_{name}": rows for name, rows in problems.items()}, output)


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn labelled tickets into the model-ready table."""
    tickets, problems = load_tickets(spark, args.tickets, for_training=True)
    _write_result_and_problems(
        _cleaner(spark, args).clean(tickets), problems, args.output
    )


def _leaks(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the contact and company names that cleaning leaves in the tickets' text."""
    tickets, problems = load_tickets(spark, args.tickets, for_training=False)
    _write_result_and_problems(
        find_leaked_names(with_row_id(tickets), _cleaner(spark, args)),
        problems,
        args.output,
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the cascade on all usable tickets and save it."""
    trained = training.train(
        _build_desk(spark, args),
        args.tickets,
        args.name,
        _build_settings(args),
        save=not args.no_save,
    )
    print(f"trained {args.name} on {trained.bundle.trained_rows:,} tickets")


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and save the cascade on one share, and record its scores on both."""
    desk = _build_desk(spark, args)
    options = {
        "settings": _build_settings(args),
        "held_out_scores": args.held_out_scores,
    }
    _print_summary(
        training.evaluate(
            desk, args.tickets, args.name, args.train_share, args.history, **options
        )
    )


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Evaluate, then refit on all tickets under the same name."""
    _print_summary(
        training.release(
            _build_desk(spark, args), args.tickets, args.name, _build_settings(args)
        )
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Evaluate the all-linear cascade and append the run to the dashboard's history."""
    _print_summary(
        linear.dashboard_run(
            _build_desk(spark, args),
            args.tickets,
            args.name,
            args.train_share,
            args.history,
        )
    )


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score tickets with a saved bundle."""
    predict(_build_desk(spark, args), args.tickets, args.name, args.keep).write.parquet(
        args.output
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the Parquet files of tickets that arrive in a folder."""
    predictor = Predictor.load(_build_desk(spark, args), args.name).with_contacts_of(
        spark.read.parquet(args.contacts)
    )
    job = STREAMS[args.keep](spark, predictor, args.output)
    job.start(
        read_parquet_stream(spark, args.tickets, MESSAGE_SCHEMA), args.every
    ).awaitTermination()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the CSV and workbook exports that arrive in a folder."""
    ExportIngest(spark, args.inbox, args.output).start(args.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    reading, rules, fitting, splitting, streaming, writing = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    reading.add_argument(
        "tickets",
        help="a Parquet table, a .csv or .xlsx file, or a folder of such files",
    )
    reading.add_argument(
        "--phrases", help="a Parquet table of the desk's prompts, footers and notices"
    )
    writing.add_argument("--output", required=True, help="a new folder for the result")
    on_desk = argparse.ArgumentParser(add_help=False, parents=[reading])
    on_desk.add_argument("--name", required=True, help="the name of the model or run")
    on_desk.add_argument(
        "--desk",
        required=True,
        help="the shared folder for models, histories and predictions",
    )
    encoders = on_desk.add_mutually_exclusive_group()
    encoders.add_argument("--vocabulary", help="a Parquet table of token vectors")
    encoders.add_argument(
        "--transformer",
        nargs=2,
        metavar=("MODEL", "TOKENIZER"),
        help="an ONNX encoder's files",
    )
    rules.add_argument(
        "--corrected", action="store_true", help="use the corrected cleaning rules"
    )
    fitting.add_argument("--epochs", type=int, help="epochs on the frozen encoder")
    fitting.add_argument(
        "--tuned-epochs",
        type=int,
        default=0,
        help="further epochs that train the token vectors too",
    )
    fitting.add_argument(
        "--dropout",
        type=float,
        help="the chance that the board network drops a value while fitting",
    )
    fitting.add_argument(
        "--rate", type=float, help="the board network's highest learning rate"
    )
    fitting.add_argument("--token-limit", type=int, default=Settings.token_limit)
    fitting.add_argument(
        "--cost",
        type=float,
        default=Settings.cost,
        help="C of the severity and impact models",
    )
    fitting.add_argument(
        "--resume-folder", help="keep the epochs here, and go on from them after a stop"
    )
    splitting.add_argument("--train-share", type=float, default=TRAIN_SHARE)
    splitting.add_argument(
        "--history", help="the history's .csv file or folder, if not the desk's own"
    )
    streaming.add_argument(
        "--output",
        required=True,
        help="the folder for the stream's tables and progress",
    )
    streaming.add_argument(
        "--every", help="keep running, e.g. '1 minute'; by default stop once caught up"
    )

    parser = argparse.ArgumentParser(prog="sortdesk", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        run: Callable[..., None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.lstrip("_"), parents=parents, help=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser

    command(_validate, writing).add_argument("exports")
    command(_clean, reading, rules, writing)
    command(_leaks, reading, rules, writing)
    command(_train, on_desk, rules, fitting).add_argument(
        "--no-save", action="store_true"
    )
    command(_evaluate, on_desk, rules, fitting, splitting).add_argument(
        "--held-out-scores",
        action="store_true",
        help="score the saved models on the test set, not refits inside it",
    )
    command(_release, on_desk, rules, fitting)
    command(_dashboard, on_desk, rules, splitting)
    command(_predict, on_desk, writing).add_argument(
        "--keep", nargs="+", default=(), help="input columns to pass on"
    )
    watch = command(_watch, on_desk, streaming)
    watch.add_argument(
        "--contacts",
        required=True,
        help="a Parquet table whose contacts are the name list",
    )
    watch.add_argument(
        "--keep",
        choices=STREAMS,
        default="log",
        help="all predictions, the latest, or daily counts",
    )
    command(_ingest, streaming).add_argument("inbox")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(arguments)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except InputError as error:
        print(f"sortdesk: {error}", file=sys.stderr)
        return 1
    return 0
