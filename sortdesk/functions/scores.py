"""Convert three-class model outputs to labels and probabilities.

Score and margin arguments are the names of array columns that hold three numbers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax(values: str) -> Column:
    """Return the index of the maximum value, breaking ties by lowest index."""
    return F.expr(f"int(array_position({values}, array_max({values})) - 1)")


def _shifted_exponentials(logits: str) -> list[str]:
    return [f"exp({logits}[{index}] - array_max({logits}))" for index in range(3)]


def softmax(logits: str) -> Column:
    """Convert logits to probabilities that sum to 1, avoiding overflow."""
    terms = _shifted_exponentials(logits)
    return F.expr(
        "array({})".format(
            ", ".join(f"{term} / ({' + '.join(terms)})" for term in terms)
        )
    )


def cross_entropy(logits: str, label_index: str) -> Column:
    """Return the negative log-softmax at ``label_index``. The result stays finite for very small probabilities."""
    return F.expr(
        f"ln({' + '.join(_shifted_exponentials(logits))}) + array_max({logits}) - {logits}[{label_index}]"
    )


def _vote_expressions(margins: str) -> list[str]:
    vote01, vote02, vote12 = (f"int({margins}[{pair}] > 0)" for pair in range(3))
    return [
        f"{vote01} + {vote02}",
        f"1 - {vote01} + {vote12}",
        f"2 - {vote02} - {vote12}",
    ]


def voted_class(margins: str) -> Column:
    """Return the class with the most one-vs-one votes, breaking ties by lowest index."""
    return argmax(f"array({', '.join(_vote_expressions(margins))})")


def vote_scores(margins: str) -> Column:
    """Return each class's one-vs-one vote count plus its summed margins, scaled to (-1/3, 1/3)."""
    d01, d02, d12 = (f"{margins}[{pair}]" for pair in range(3))
    margin_sums = [f"({d01} + {d02})", f"({d12} - {d01})", f"(-{d02} - {d12})"]
    scores = (
        f"{votes} + {s} / (3 * (abs({s}) + 1))"
        for votes, s in zip(_vote_expressions(margins), margin_sums)
    )
    return F.expr(f"array({', '.join(scores)})")
