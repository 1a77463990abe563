"""Ticket schemas and the allowed values of the three labels."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

BOARDS = (36, 41, 43)
# Low, medium and high. Exports store severity and impact as 1, 2 and 3.
LEVELS = (0, 1, 2)

CLASSES = {"board": BOARDS, "severity": LEVELS, "impact": LEVELS}
TARGETS = tuple(CLASSES)
LEVEL_TARGETS = ("severity", "impact")
PREDICTED_LABEL_COLUMNS = tuple(f"predicted_{target}" for target in TARGETS)

TRAIN, VALID, TEST = "Train", "Valid", "Test"

# Ticket source channels, keyed by one-hot column name.
SOURCES = {
    "email_connector": "Email Connector",
    "deskdirector": "DeskDirector",
    "email": "Email",
    "renewal": "Renewal",
    "escalation": "Escalation",
}

# The ten columns of a labelled export, with their Spark types.
TICKET_COLUMNS = {
    "ticketnbr": "bigint",
    "contact_name": "string",
    "company_name": "string",
    "summary": "string",
    "initial_description": "string",
    "sr_impact_recid": "int",
    "sr_severity_recid": "int",
    "sr_board_recid": "int",
    "source": "string",
    "date_entered": "timestamp",
}
# Columns required for scoring.
TEXT_COLUMNS = tuple(
    name for name, dtype in TICKET_COLUMNS.items() if dtype == "string"
)
# Row identifier columns. Which ones apply depends on whether the source is a table, a stream or files.
IDENTITY_COLUMNS = ("row_id", "message_id", "file_name", "record_no")

MESSAGE_SCHEMA = (
    "message_id bigint, ticketnbr bigint, contact_name string, company_name string, "
    "summary string, initial_description string, source string, "
    "date_entered timestamp, received_at timestamp"
)
RUN_PREDICTION_SCHEMA = (
    "row_id bigint, model_name string, subset string, "
    "predicted_board int, predicted_severity int, predicted_impact int"
)


class InputError(ValueError):
    """Raised when a column, class, model, file or setting that the job needs is missing or invalid."""


def present_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the lower-case ``names`` that match a column of ``df``, ignoring the column's case."""
    columns = {column.lower() for column in df.columns}
    return [name for name in names if name in columns]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise an :class:`InputError` listing any required columns that are missing from ``df``."""
    required = list(names)
    present = present_columns(df, required)
    missing = [name for name in required if name not in present]
    if missing:
        raise InputError(f"the input lacks required columns: {', '.join(missing)}")
