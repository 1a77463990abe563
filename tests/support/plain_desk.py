"""Reference pipeline that cleans and scores the tables in a data directory without Spark."""

from functools import cache, partial
from itertools import product

import numpy as np

from sortdesk.schema import CLASSES
from tests.support.compare import read_rows
from tests.support.plain_models import (
    ReferenceEncoder,
    accuracy,
    score_cascade,
    tolerant,
    weighted_f1,
)
from tests.support.plain_text import ReferenceCleaner


def zero_based_labels(ticket):
    levels = {
        target: ticket.get(f"sr_{target}_recid") for target in ("severity", "impact")
    }
    return {"board": ticket.get("sr_board_recid")} | {
        t: None if raw is None else raw - 1 for t, raw in levels.items()
    }


class ReferencePipeline:
    def __init__(self, data_dir):
        self.folder = data_dir
        self.cleaner = ReferenceCleaner(read_rows(data_dir, "site_phrases"))
        self.encoder = ReferenceEncoder(read_rows(data_dir, "encoder_vocab"))
        self.weights = {
            row.pop("model_name"): {
                name: np.array(values) for name, values in row.items()
            }
            for row in read_rows(data_dir, "saved_models")
        }

    def clean(self, tickets, contact_names=None):
        texts = self.cleaner.texts(tickets, contact_names)
        return [
            ticket | zero_based_labels(ticket) | {"combined_text": text}
            for ticket, text in zip(tickets, texts)
        ]

    def score(self, cleaned_tickets, model="prod"):
        return [
            t
            | score_cascade(
                self.encoder, self.weights[model], t["combined_text"], t["source"]
            )
            for t in cleaned_tickets
        ]

    @cache
    def cleaned(self, table, names_from=None):
        contact_names = self.cleaner.names(read_rows(self.folder, names_from or table))
        return self.clean(read_rows(self.folder, table), contact_names)

    @cache
    def scored(self, table, model="prod", names_from=None):
        return self.score(self.cleaned(table, names_from), model)


get_reference_pipeline = cache(ReferencePipeline)


def summarize_runs(results, f1_weight_by):
    """Yield each run's metrics, class counts and proportions of low labels, keyed by history table column name."""
    for run in {row["model_name"] for row in results}:
        summary = {"model_name": run}
        for subset, (target, classes) in product(("train", "test"), CLASSES.items()):
            rows = [
                row
                for row in results
                if row["model_name"] == run and row["subset"] == subset.title()
            ]
            labels = [row[target] for row in rows if row[target] is not None]
            pairs = [(row[target], row[f"predicted_{target}"]) for row in rows]
            pairs = [pair for pair in pairs if set(pair) <= set(classes)]
            if target == "board":
                metrics = {
                    "accuracy": accuracy,
                    "f1_score": partial(weighted_f1, by=f1_weight_by),
                }
                count_columns = [f"brd_{board}" for board in classes]
            else:
                metrics = {
                    "custom_metric": tolerant,
                    "f1_weighted": partial(weighted_f1, by=f1_weight_by),
                }
                count_columns = [
                    f"{level}_{target[:3]}" for level in ("low", "med", "high")
                ]
            values = {
                f"{target}_{name}": metric(pairs) if pairs else None
                for name, metric in metrics.items()
            }
            values |= {
                "size": len(rows),
                **dict(zip(count_columns, map(labels.count, classes))),
            }
            values[f"{target}_proportion_low_vs_mediumhigh"] = (
                labels.count(0) / len(labels) if labels else None
            )
            summary |= {f"{subset}_{name}": value for name, value in values.items()}
        yield summary
