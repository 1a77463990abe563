"""Label and source encodings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sortdesk.schema import BOARDS, CLASSES, SOURCES, TARGETS


def _to_flag(condition: str) -> Column:
    """Return 1 where a SQL condition is true and 0 where it is false or null."""
    return F.expr(f"if({condition}, 1, 0)")


def raw_label(target: str) -> str:
    """Return the name of the export column that holds a target's label."""
    return f"sr_{target}_recid"


def actual_labels() -> dict[str, Column]:
    """Return the label columns: ``board`` as exported, ``severity`` and ``impact`` shifted to be zero-based."""
    return {
        "board": F.col("sr_board_recid"),
        "severity": F.expr("try_subtract(sr_severity_recid, 1)"),
        "impact": F.expr("try_subtract(sr_impact_recid, 1)"),
    }


def has_usable_labels() -> Column:
    """Check whether all three labels of a raw ticket are known classes. The result is never null."""
    labels = actual_labels()
    valid_board, valid_severity, valid_impact = (
        labels[target].isin(*CLASSES[target]) for target in TARGETS
    )
    return F.coalesce(valid_board & valid_severity & valid_impact, F.lit(False))


def class_index(column: str, target: str) -> Column:
    """Map a label to its class index (0 to 2) for the target, or to null if the label is unknown."""
    cases = " ".join(
        f"WHEN {label} THEN {index}" for index, label in enumerate(CLASSES[target])
    )
    return F.expr(f"CASE {column} {cases} END")


def board_from_index(index: Column) -> Column:
    """Map a class index to its board id."""
    return F.get(F.expr(f"array{BOARDS}"), index)


def class_label(index: Column, target: Column) -> Column:
    """Map a class index to its label. This is the inverse of :func:`class_index`, with the target as a column."""
    return F.when(target == "board", board_from_index(index)).otherwise(index)


def source_flags() -> dict[str, Column]:
    """One-hot encode ``source``. An unknown spelling or channel sets all five columns to zero."""
    return {name: _to_flag(f"source = '{source}'") for name, source in SOURCES.items()}


def board_flags(column: str) -> dict[str, Column]:
    """One-hot encode an actual or predicted board column."""
    return {f"brd{board}": _to_flag(f"{column} = {board}") for board in BOARDS}


def severity_flags(*, corrected: bool = False) -> dict[str, Column]:
    """Return two binary severity flags: low vs. medium/high, and low/medium vs. high.

    The standard flags treat the exported value (1 to 3) as if it were zero-based.
    """
    medium_severity = 2 if corrected else 1
    return {
        "low_vs_medhigh": _to_flag(f"sr_severity_recid >= {medium_severity}"),
        "lowmed_vs_high": _to_flag(f"sr_severity_recid = {medium_severity + 1}"),
    }
