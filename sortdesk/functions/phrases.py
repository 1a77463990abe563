"""Site-specific phrases that cleaning removes: form prompts, footers and notices."""

import json
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from sortdesk.session import collect_small

# Each phrase becomes a literal in the query plan and costs one pass over every text.
MAX_PHRASES = 10_000


class Phrase(NamedTuple):
    """A literal phrase and its replacement.

    ``kind`` selects the rule that uses it: ``form_prompt``, ``early_footer``, ``alert``,
    ``footer``, ``renewal``, ``escalation`` or ``banner``.
    """

    phrase_id: int
    kind: str
    phrase: str
    replacement: str


@dataclass(frozen=True)
class SitePhrases:
    """The phrases configured for one help desk. Empty by default."""

    entries: tuple[Phrase, ...] = ()

    @classmethod
    def from_table(cls, phrases_df: DataFrame) -> Self:
        """Load phrases from a DataFrame with a column for each :class:`Phrase` field."""
        table = collect_small(
            phrases_df.select(*Phrase._fields), MAX_PHRASES, "the phrase table"
        )
        return cls(tuple(Phrase(**row) for row in table.to_pylist()))

    @classmethod
    def from_json(cls, text: str) -> Self:
        return cls(tuple(map(Phrase._make, json.loads(text))))

    def to_json(self) -> str:
        return json.dumps(sorted(self.entries))

    def of_kind(self, kind: str) -> list[tuple[str, str]]:
        """Return the (phrase, replacement) pairs of the given kind, in the order they are applied."""
        return [
            (e.phrase, e.replacement) for e in sorted(self.entries) if e.kind == kind
        ]
