"""Turn raw tickets into one scrubbed text each.

All of cleaning is row-local but for one step: a block that opens with the name of *any*
contact in the batch is a signature. See :mod:`sortdesk.operators.names` for that step.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortdesk.functions import blocks, labels, stages
from sortdesk.functions.phrases import SitePhrases
from sortdesk.functions.text import strip_mail_artifacts
from sortdesk.operators.names import BATCHES_COLUMN, HELPER_COLUMNS, NameList, is_listed
from sortdesk.schema import (
    IDENTITY_COLUMNS,
    TARGETS,
    TEXT_COLUMNS,
    TICKET_COLUMNS,
    present_columns,
    require_columns,
)
from sortdesk.session import meanwhile, spread

RAW_BODY = "initial_description"


@dataclass(frozen=True)
class Cleaner:
    """The cleaning rules of one desk: its phrases, and the standard or the corrected rule set.

    The large expressions are built once per instance, which a stream saves on every batch.
    """

    phrases: SitePhrases = SitePhrases()
    corrected: bool = False

    def own_name(self) -> Column:
        """A ticket's own entry in the name list."""
        return stages.normalize_contact_name(
            F.col("contact_name"), corrected=self.corrected
        )

    def contact_names(
        self, tickets: DataFrame, within: Sequence[str] = ()
    ) -> DataFrame:
        """The name list of a batch: one row per distinct ``name`` and ``within`` group."""
        names = tickets.select(*within, self.own_name().alias("name"))
        return names.where("name IS NOT NULL").distinct()

    def summary(self) -> Column:
        """A ticket's cleaned subject line."""
        columns = map(F.col, ("summary", "contact_name", "company_name"))
        return stages.clean_summary(*columns, corrected=self.corrected)

    @cached_property
    def body_blocks(self) -> Column:
        """A ticket's pre-cleaned description as blocks of lines."""
        return blocks.split_blocks(self._precleaned_body())

    def with_body(
        self,
        tickets: DataFrame,
        names: NameList | None = None,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the description by ``body``: the same without its greeting, header and signature blocks.

        ``names`` is a fixed name list. Without it the tickets' own contacts are the list,
        separately for each value of the non-null ``within`` columns.
        """
        return (
            self._with_body(tickets, names, within)
            .withColumnRenamed("_body", "body")
            .drop(*HELPER_COLUMNS)
        )

    def with_description(self, tickets: DataFrame) -> DataFrame:
        """Replace the raw body by ``description``, the fully cleaned one."""
        return (
            self._with_body(tickets)
            .withColumn("description", self._description)
            .drop("_body", *HELPER_COLUMNS)
        )

    def with_text(
        self,
        tickets: DataFrame,
        names: NameList | None = None,
        within: Sequence[str] = (),
        *,
        keep_raw: bool = False,
        keep_description: bool = False,
        keep_heads: bool = False,
    ) -> DataFrame:
        """Add ``combined_text``, which the models read. See :meth:`with_body` for the name list.

        The raw body is most of a ticket and would have to be stored beside its blocks, so it stays only with
        ``keep_raw``. On request, also add the cleaned ``description``, and the ``heads`` that a name could remove.
        """
        # Building the large expressions takes about as long as the jobs of the name join.
        with meanwhile(lambda: (self._message, self._description, self._combined_text)):
            with_body = self._with_body(tickets, names, within, keep_raw)
        described = with_body.withColumn("_description", self._description)
        kept = {"description": F.col("_description")} if keep_description else {}
        kept |= {"heads": blocks.open_heads(F.col("_blocks"))} if keep_heads else {}
        combined = described.withColumns({**kept, "combined_text": self._combined_text})
        return combined.drop("_body", "_description", *HELPER_COLUMNS)

    def with_text_by_batch(self, tickets: DataFrame, batches: Column) -> DataFrame:
        """:meth:`with_text` for overlapping batches, each with its own contacts as the name list.

        ``batches`` is the array of the labels of a ticket's batches. A ticket is cleaned once for all batches whose
        lists have the same of its heads, and has one row for them, with their labels as :data:`BATCHES`.
        """
        tickets = tickets.withColumn(BATCHES_COLUMN, batches)
        names = self.contact_names(
            tickets.withColumn("_batch", F.explode(BATCHES_COLUMN)), ["_batch"]
        )
        return self.with_text(
            tickets,
            NameList(
                names.groupBy("name").agg(
                    F.collect_list("_batch").alias(BATCHES_COLUMN)
                )
            ),
        )

    def clean(self, tickets: DataFrame) -> DataFrame:
        """The model-ready table: identity, text, shifted labels and flags; one row per ticket."""
        require_columns(tickets, TICKET_COLUMNS)
        identity = present_columns(tickets, IDENTITY_COLUMNS)
        needed = tickets.select(
            *identity, *TEXT_COLUMNS, *map(labels.raw_label, TARGETS)
        )
        return self.with_text(needed).select(
            *identity, "combined_text", *label_columns(corrected=self.corrected)
        )

    def _with_body(
        self,
        tickets: DataFrame,
        names: NameList | None = None,
        within: Sequence[str] = (),
        keep_raw: bool = False,
    ) -> DataFrame:
        own_name = self.own_name() if names is None else None
        names = names or NameList(self.contact_names(tickets, within), tuple(within))
        matched = names.match(
            tickets,
            self._sifted_blocks,
            blocks.open_heads,
            own_name,
            [] if keep_raw else [RAW_BODY],
        )
        return matched.withColumn("_body", self._message)

    def _precleaned_body(self) -> Column:
        if not self.corrected:
            return stages.preclean_body(F.col(RAW_BODY))
        body = strip_mail_artifacts(
            stages.cell_to_text(F.col(RAW_BODY), corrected=True), self.phrases
        )
        return stages.strip_layout(body, corrected=True)

    @cached_property
    def _sifted_blocks(self) -> Column:
        return blocks.prefilter_blocks(self._precleaned_body())

    @cached_property
    def _message(self) -> Column:
        return blocks.build_message_text(F.col("_blocks"), is_listed)

    @cached_property
    def _description(self) -> Column:
        return stages.clean_message(
            F.col("_body"), self.phrases, corrected=self.corrected
        )

    @cached_property
    def _combined_text(self) -> Column:
        joined = F.concat(self.summary(), F.lit(". "), "_description", F.lit("."))
        return stages.final_scrub(joined, self.phrases, corrected=self.corrected)


def label_columns(*, corrected: bool = False) -> list[Column]:
    """The fourteen columns of a clean ticket that come from its labels and source."""
    actual = labels.actual_labels()
    columns = {
        "impact": actual["impact"],
        "severity": actual["severity"],
        "board": actual["board"],
        "source": F.col("source"),
        **labels.source_flags(),
        **labels.board_flags("sr_board_recid"),
        **labels.severity_flags(corrected=corrected),
    }
    return [column.alias(name) for name, column in columns.items()]


def explode_body_lines(tickets: DataFrame) -> DataFrame:
    """One row per line of every body, with its place and whether it is a greeting or flagged."""
    identity = present_columns(tickets, IDENTITY_COLUMNS)
    line = F.col("line")
    return (
        spread(tickets)
        .select(
            *identity, F.posexplode(Cleaner().body_blocks).alias("block_no", "lines")
        )
        .select(*identity, "block_no", F.posexplode("lines").alias("line_no", "line"))
        .withColumns(
            {
                "is_greeting": blocks.is_greeting(line),
                "is_flagged": blocks.is_boilerplate_line(line),
            }
        )
    )


def find_contact_name_blocks(tickets: DataFrame) -> DataFrame:
    """One row per block that opens with the name of any contact in the batch."""
    cleaner = Cleaner()
    identity = present_columns(tickets, IDENTITY_COLUMNS)

    def all_heads(body_blocks: Column) -> Column:
        return F.transform(body_blocks, blocks.block_head)

    contacts = NameList(cleaner.contact_names(tickets))
    matched = contacts.match(
        tickets, cleaner.body_blocks, all_heads, cleaner.own_name(), [RAW_BODY]
    )
    names = F.transform(
        all_heads(F.col("_blocks")), lambda head: F.when(is_listed(head), head)
    )
    return (
        matched.select(
            *identity,
            cleaner.own_name().alias("own_name"),
            F.posexplode(names).alias("block_no", "name"),
        )
        .where("name IS NOT NULL")
        .selectExpr(*identity, "block_no", "name", "name = own_name AS own_contact")
    )
