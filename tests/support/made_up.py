"""Synthetic service desk tables that cover edge cases. All names, addresses and numbers are fictitious."""

import csv
import io
import random
import string
import zipfile
from datetime import UTC, datetime, timedelta
from xml.sax.saxutils import escape

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from sortdesk.schema import BOARDS, SOURCES, TEXT_COLUMNS

EMBEDDING_DIM = 12

HEADER = [
    "ticketNbr",
    "contact_name",
    "company_name",
    "Summary",
    "Initial_Description",
    "SR_Impact_RecID",
    "SR_Severity_RecID",
    "SR_Board_RecID",
    "Source",
    "date_entered",
]

PHRASES = [
    {"phrase_id": phrase_id, "kind": kind, "phrase": phrase, "replacement": replacement}
    for phrase_id, kind, phrase, replacement in [
        (9, "footer", "spare the trees.", " "),
        (1, "form_prompt", "what went wrong", " "),
        (2, "form_prompt", "who's affected (roughly)?", " "),
        (3, "early_footer", "visit our shop.", ""),
        (4, "alert", "Watchdog barked", "Watchdog notice."),
        (5, "footer", "please spare the trees.", ""),
        (6, "renewal", "a licence lapses (soon)", ""),
        (7, "escalation", ", second notice", "."),
        (8, "banner", "careful: this email originated outside.", "ignored"),
        (10, "renewal", "fee due", "$1 \\ due"),
    ]
]

CONTACTS = [
    "Ada Quill",
    "ada quill",
    "Bo Renk",
    "Renk, Bo",
    " Cy Vale ",
    "ÉLO DRAN",
    "İz Ok",
    "mo",
    "",
    None,
]
COMPANIES = ["Acme", "acme", "Nanbury Ltd", "a-b", "", None]

# Random concatenations of these fragments exercise every cleaning rule and the edge cases between rules.
TEXT_FRAGMENTS = [
    *" " * 14,
    *"..--,,!@[]()|*/+:_\\\"'",
    "\n",
    "\n",
    "\n\n",
    "\n\n",
    "\r\n",
    "\r",
    "\t",
    "\x0b",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "   ",
    " - ",
    " -  ",
    " + ",
    " . ",
    "###",
    "```",
    ": :",
    "( )",
    "•",
    "●",
    "é",
    "é",
    "İ",
    "打印",
    "😕",
    "𝒜",
    "𝟗",
    "٤٥٦",
    "²",
    "“",
    "a",
    "i",
    "t",
    "x y",
    "7",
    "42",
    "2024",
    "nan",
    "finance",
    "printer",
    "VPN",
    "hi",
    "Hi ",
    "hello,",
    "hey ",
    "good morning",
    "Good day,",
    "let me know",
    "to ",
    "ok",
    "From: ",
    "cc:",
    "thanks",
    "regards",
    "this message is",
    "http://",
    "https://",
    "www.",
    "WWW.",
    ".com",
    ".test",
    "example.org",
    "me@example.test",
    "192.0.2.17",
    "1 (555) 555-0100",
    "555.555.0199",
    "Q1Q 2Z3",
    "q1q-2z3",
    "q 1 q 2 z 3",
    " ab ",
    "sw ",
    "calgary",
    "tel:",
    "[logo]",
    "[Logo]",
    "[image]",
    "[Email Signature]",
    "[]",
    " -Apr- ",
    "acme",
    *(f"\n\n{name}{end}" for name in CONTACTS if name for end in (",", "\n")),
    *(phrase["phrase"] for phrase in PHRASES),
]

# One keyword per class of each target, so that models can learn the labels from the text.
LABEL_KEYWORDS = {
    "board": ("invoice", "laptop", "router"),
    "severity": ("whenever", "annoying", "emergency"),
    "impact": ("myself", "team", "everybody"),
}


def random_noisy_text(rng, max_fragments):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))


def make_noisy_ticket(rng):
    """Return random noisy values for the five text columns."""
    return {
        "contact_name": rng.choice(CONTACTS),
        "company_name": rng.choice(COMPANIES),
        "summary": None if rng.random() < 0.05 else random_noisy_text(rng, 8),
        "initial_description": (
            None if rng.random() < 0.05 else random_noisy_text(rng, 40)
        ),
        "source": rng.choice([*SOURCES.values(), "email", "Phone", "", None]),
    }


def make_ticket(row_id, summary="", description="", contact="Alex Roe", **overrides):
    """Build a labelled ticket with valid defaults."""
    return {
        "row_id": row_id,
        "ticketnbr": 0,
        "contact_name": contact,
        "company_name": "Acme",
        "summary": summary,
        "initial_description": description,
        "sr_impact_recid": 1,
        "sr_severity_recid": 1,
        "sr_board_recid": 36,
        "source": "Email",
        "date_entered": datetime(2024, 1, 1, tzinfo=UTC),
    } | overrides


def _random_timestamp(rng, start_year, days):
    return datetime(start_year, 1, 1, tzinfo=UTC) + timedelta(
        days=rng.randrange(days), hours=rng.choice([0, 11, 23])
    )


def make_labelled_tickets(rng, num_learnable, num_noisy):
    """Return a shuffled mix of tickets with label keywords and noisy tickets with mostly null or invalid labels."""
    rows = []
    for i, row_id in enumerate(
        rng.sample(range(-50, 5_000_000), num_learnable + num_noisy)
    ):
        row = make_ticket(
            row_id,
            ticketnbr=rng.choice([None, 0, i]),
            **{"contact": f"Contact {i % 40}"},
        )
        if i < num_learnable:
            board, severity, impact = rng.choices(range(3), [5, 3, 2], k=3)
            keywords = [
                LABEL_KEYWORDS[target][index]
                for target, index in zip(LABEL_KEYWORDS, (board, severity, impact))
            ]
            body = f"Hello,\n\nabout the {' and '.join(keywords)}\n\nContact {rng.randrange(45)}, clerk"
            row |= {
                "summary": keywords[0],
                "initial_description": body,
                "source": rng.choice(list(SOURCES.values())),
            }
            labels = BOARDS[board], severity + 1, impact + 1
        else:
            row |= make_noisy_ticket(rng)
            labels = (
                rng.choice([None, 12]),
                rng.choice([None, 0, 4] * 9 + [2]),
                rng.choice([None, -1, 4] * 9 + [3]),
            )
        row |= dict(
            zip(("sr_board_recid", "sr_severity_recid", "sr_impact_recid"), labels)
        )
        rows.append(
            row
            | {
                "date_entered": (
                    None if rng.random() < 0.1 else _random_timestamp(rng, 2023, 730)
                )
            }
        )
    rows[-1]["initial_description"] = "many words " * 400 + "z" * 300
    rng.shuffle(rows)
    return rows


def make_messages(rng, count):
    """Return unlabelled tickets with duplicate deliveries, updates, timestamp ties and missing ticket numbers."""
    rows = [
        {
            "message_id": i,
            "ticketnbr": rng.choice([None, 0, -4, 7, 7, 3_000_000 + i, i + 10]),
        }
        | make_noisy_ticket(rng)
        | {
            "date_entered": (
                None if rng.random() < 0.1 else _random_timestamp(rng, 2025, 4)
            )
        }
        | {"received_at": _random_timestamp(rng, 2025, 2)}
        for i in range(count)
    ]
    rows += rng.choices(rows, k=10) + [rows[0]] * (count // 2)
    rng.shuffle(rows)
    return rows


def vocabulary():
    characters = string.ascii_lowercase.replace("q", "") + "0123456789"
    words = [word for keywords in LABEL_KEYWORDS.values() for word in keywords] + [
        "print",
        "printer",
        "##er",
        "##ance",
        "fin",
    ]
    tokens = [
        "[UNK]",
        *".,!-[]",
        *characters,
        *(f"##{c}" for c in characters),
        *words,
        "[SEP]",
        "[PAD]",
        "[CLS]",
    ]
    vectors = (
        np.random.default_rng(0)
        .normal(size=(len(tokens), EMBEDDING_DIM))
        .astype(np.float32)
    )
    return [
        {
            "token": token,
            "token_id": 2**33 - 3 * index,
            "vector": (vector * (8 if token in words else 1)).tolist(),
        }
        for index, (token, vector) in enumerate(zip(tokens, vectors))
    ]


def weights(seed, include_level_weights=True):
    shapes = {
        "hidden_weights": (64, EMBEDDING_DIM),
        "hidden_bias": 64,
        "norm_gain": 64,
        "norm_bias": 64,
    }
    shapes |= {"output_weights": (3, 64), "output_bias": 3}
    for target in ("severity", "impact") if include_level_weights else ():
        shapes |= {f"{target}_weights": (3, EMBEDDING_DIM + 8), f"{target}_bias": 3}
    rng = np.random.default_rng(seed)
    return {
        name: rng.normal(scale=0.5, size=shape).tolist()
        for name, shape in shapes.items()
    }


def make_csv_bytes(rows, line_terminator="\n", encoding="utf-8"):
    buffer = io.StringIO(newline="")
    csv.writer(
        buffer, lineterminator=line_terminator, quoting=csv.QUOTE_NONNUMERIC
    ).writerows(rows)
    return buffer.getvalue().encode(encoding)


def make_workbook_from_xml(sheet_data, shared_strings=""):
    """Build an XLSX workbook whose first worksheet, stored as ``sheet2.xml``, contains the given XML rows."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>'
        '<sheet name="Export" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData><row><c><v>1</v></c></row></sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{sheet_data}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def rows_to_sheet_xml(rows):
    def cell_to_xml(column_letter, value):
        if isinstance(value, str):
            return f'<c r="{column_letter}1" t="inlineStr"><is><t>{escape(value, {chr(13): "&#13;"})}</t></is></c>'
        return "" if value is None else f'<c r="{column_letter}1"><v>{value}</v></c>'

    return "".join(
        f"<row>{''.join(map(cell_to_xml, string.ascii_uppercase, row))}</row>"
        for row in rows
    )


def make_workbook_bytes(rows):
    return make_workbook_from_xml(rows_to_sheet_xml(rows))


def make_export_files(rng):
    """Return the contents of each file and the tickets of each valid file in row order, both keyed by file name."""
    file_names = [
        "first export.csv",
        "second.v2.csv",
        "book one.xlsx",
        "book_two.xlsx",
        "unlabelled.csv",
    ]
    tickets = {name: make_labelled_tickets(rng, 40, 0) for name in file_names}

    def build_rows(name, header):
        return [header] + [
            [None if h == "date_entered" else t[h.lower()] for h in header]
            for t in tickets[name]
        ]

    valid_workbook = make_workbook_bytes(build_rows("book one.xlsx", HEADER))
    files = {
        "first export.csv": make_csv_bytes(
            build_rows("first export.csv", HEADER), "\r\n", "utf-8-sig"
        ),
        "second.v2.csv": make_csv_bytes(build_rows("second.v2.csv", HEADER[::-1])),
        "book one.xlsx": valid_workbook,
        "book_two.xlsx": make_workbook_bytes(build_rows("book_two.xlsx", HEADER[::-1])),
        "unlabelled.csv": make_csv_bytes(
            build_rows("unlabelled.csv", list(TEXT_COLUMNS))
        ),
        "cut.xlsx": valid_workbook[:-40],
        "empty.csv": b"",
        "notes.txt": b"just notes",
        "stray.parquet": b"not an export",
        "partial.csv": make_csv_bytes(
            [["contact_name", "Summary"], ["Contact 44", "no body"]]
        ),
    }
    return files, tickets


def _make_past_runs(rng, row_ids):
    predictions = [
        {
            "row_id": row_id,
            "model_name": run,
            "subset": "Train" if run == "no/test" else rng.choice(["Train", "Test"]),
        }
        | {
            "predicted_board": rng.choice([36, 41, 43, 12, None]),
            "predicted_severity": rng.choice([0, 1, 2, 5, None]),
        }
        | {"predicted_impact": None if run == "007" else rng.choice([0, 1])}
        for run in ("007", ' spring, "b" ', "no/test")
        for row_id in [*rng.sample(row_ids, 150), 9_999_999]
    ]
    predictions.append(predictions[-1] | {"model_name": "all gone"})
    distributions = [
        (0.5, 0, 0.5),
        (0.25, 0.125, 0.625),
        (0.375, 0.25, 0.375),
        (0, 1, 0),
        (1, 0, 0),
    ] * 4
    distributions += [
        (None, 0.5, 0.5),
        (float("nan"), 0, 1),
        (1.5, 0, 0),
        (-0.25, 0.5, 0.75),
    ]
    probabilities = [
        {"row_id": row_id, "model_name": model, "target": target}
        | dict(zip(("pr_0", "pr_1", "pr_2"), rng.choice(distributions)))
        for row_id in [*row_ids[:60], 9_999_999]
        for model in ("panel_a", "panel_b", "panel_c", "guest")
        for target in ("board", "severity", "impact", "mood")
        if rng.random() < 0.95
    ]
    return predictions, probabilities + rng.choices(probabilities, k=100)
