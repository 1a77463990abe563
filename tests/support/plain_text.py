"""Row-by-row reference implementation of text cleaning, using Python strings and regexes without guard checks."""

import re
from collections import defaultdict
from functools import cache
from string import ascii_lowercase

from sortdesk.functions import patterns

DELIMITERS = r"\*|--+|\s-|-\s|/"
OCTET = "(25[0-5]|2[0-4][0-9]|[01]?[0-9][0-9]?)"
LINK_RULES = [
    (
        r"(https?://)?[-a-zA-Z0-9.]{2,256}\.[a-z]{2,4}(?!\w)(/[-a-zA-Z0-9@:%_+.~#?&/=]*)?",
        " ",
    ),
    (r"\s*?www\.\S*\.[A-Za-z]{2,5}\s*", " "),
    (r"\s*?WWW\.\S*\.[A-Za-z]{2,5}\s*", " "),
]
POSTAL_CODE_RULES = [
    (r"LDL(\s*|-)DLD|L D L D L D".replace("L", "[A-Za-z]").replace("D", "[0-9]"), "")
]
NORMALIZATION_RULES = [
    (r" (- )+ | \.+ | (\+ )+ | {3}", " "),
    (r" [^\n] [^\n] ", ""),
    (r"\.\.", ""),
    (r"\. \.", "."),
    (r"\s{2,}", " "),
    (r" \.", ""),
]
MAIL_ARTIFACT_RULES = [
    (r"\.".join([OCTET] * 4), ""),
    (r"(?m)^(from|sent|to|cc|bcc|subject|importance):[^\n]*", ""),
    (r"[a-z0-9_.+-]+@[a-z0-9-]+\.[a-z0-9.-]+", ""),
    (r"\[[^\n]*?\]", ""),
    (r"\d[ ().-]*\d{3}[ ().-]*\d{3}[ ().-]*\d{4}", ""),
    (r"\d{3}[ ().-]*\d{3}[ ().-]*\d{4}", ""),
]

_compile_cached = cache(re.compile)


def apply_rules(text, *rule_lists):
    for rules in rule_lists:
        for pattern, replacement in rules:
            text = _compile_cached(pattern).sub(replacement.replace("\\", "\\\\"), text)
    return text


def literal_removal_rules(literals):
    return [(re.escape(literal), " ") for literal in literals]


def email_rules(corrected=False):
    path_pattern = r"[/\w.-]*" if corrected else r"[/\w .-]*"
    return [
        (r"(https?://)?[\da-z.-]+\.[a-z.]{2,6}" + path_pattern, ""),
        (r"\S*@\S*\s?", " "),
    ]


def strip_non_ascii(text):
    return "".join(filter(str.isascii, text))


def classify_line(line):
    """Classify a line as ``greeting``, ``flagged`` or ``text``."""
    stripped = line.strip()
    first_word = stripped.partition(" ")[0]
    if (
        not stripped
        or "|" in stripped
        or first_word in patterns.GREETING_WORDS
        or stripped in patterns.GREETING_LINES
    ):
        return "greeting"
    header_words = {
        "to",
        "from",
        "cc",
        "http",
        "ph",
        "sent",
        "ok",
        "ext",
        *ascii_lowercase,
    } - {"a", "i"}
    return (
        "flagged"
        if first_word in header_words or stripped in patterns.CLOSING_LINES
        else "text"
    )


def get_first_clause(lines):
    return lines[0].partition(",")[0].strip()


class ReferenceCleaner:
    def __init__(self, phrase_rows=(), corrected=False):
        self.corrected = corrected
        self.missing = "" if corrected else "nan"
        self.phrases = defaultdict(list)
        for row in sorted(phrase_rows, key=lambda row: row["phrase_id"]):
            phrase = (
                row["phrase"].lower()
                if corrected and row["kind"] == "alert"
                else row["phrase"]
            )
            self.phrases[row["kind"]].append((re.escape(phrase), row["replacement"]))

    def cell(self, ticket, column):
        return self.missing if ticket[column] is None else ticket[column]

    def names(self, tickets):
        eligible_tickets = (
            t for t in tickets if not self.corrected or t["contact_name"] is not None
        )
        return {
            self.cell(ticket, "contact_name").lower() for ticket in eligible_tickets
        }

    def mail_artifacts(self, text):
        return apply_rules(
            text.lower(),
            [(banner, "") for banner, _ in self.phrases["banner"]],
            MAIL_ARTIFACT_RULES,
        )

    def preclean(self, ticket):
        body = self.cell(ticket, "initial_description").lower()
        markers = ["[logo]", "[image]"]
        if self.corrected:
            body = self.mail_artifacts(body)
            markers = ["•", "●", *map(str.lower, patterns.IMAGE_TAGS)]
        return apply_rules(body, [(DELIMITERS, " ")], literal_removal_rules(markers))

    def blocks(self, ticket):
        return [
            block.replace("\r", "\n").split("\n")
            for block in re.split("\n\n|\r\n", self.preclean(ticket))
        ]

    def body(self, ticket, contact_names):
        def extract_content(lines):
            line_type = classify_line(lines[0])
            clauses = re.split("[,.!]", lines[0])
            if line_type == "text":
                return [] if get_first_clause(lines) in contact_names else lines
            remaining = clauses[1:] if len(clauses) > 2 else lines[1:]
            return (
                remaining
                if line_type == "greeting"
                and remaining
                and classify_line(remaining[0]) == "text"
                else []
            )

        return "".join(
            " " + " ".join(extract_content(lines)) for lines in self.blocks(ticket)
        )

    def scrub(self, text):
        return apply_rules(
            strip_non_ascii(text.lower()),
            [(r"\n|" + DELIMITERS, " ")],
            email_rules(self.corrected),
            LINK_RULES,
            [(r"\d{3,}", " "), (r"\s{2,}", " ")],
            self.phrases["form_prompt"],
            literal_removal_rules(patterns.COMMON_GREETINGS),
        )

    def cut(self, text):
        return apply_rules(
            text, [(f"(?s){marker}.*", "") for marker in patterns.SIGNOFF_MARKERS]
        )

    def description(self, ticket, contact_names):
        return self.cut(
            self.scrub(
                apply_rules(
                    self.body(ticket, contact_names), self.phrases["form_prompt"]
                )
            )
        )

    def summary(self, ticket):
        raw, *sender_names = (
            self.cell(ticket, column)
            for column in ("summary", "contact_name", "company_name")
        )
        cleaned = strip_non_ascii(
            raw.lower() if self.corrected else raw.lower().replace("nan", "")
        )
        for name in sender_names:
            cleaned = cleaned.replace(
                strip_non_ascii(name.lower()) if self.corrected else name, ""
            )
        before, _, after = (cleaned if self.corrected else raw).partition("-")
        return ((after or before) if "-" in cleaned else cleaned).strip()

    def site_phrases(self, text):
        return apply_rules(
            text,
            self.phrases["early_footer"],
            [
                (rf"(?s)\A.*?{phrase}.*", replacement)
                for phrase, replacement in self.phrases["alert"]
            ],
            self.phrases["footer"],
            [
                ("( -[A-z]{3}- )?" + phrase, replacement)
                for phrase, replacement in self.phrases["renewal"]
            ],
            [(r"\A\Z", "renewal")],
            self.phrases["escalation"],
        )

    def final(self, text):
        text = apply_rules(
            text,
            POSTAL_CODE_RULES,
            literal_removal_rules(patterns.ADDRESS_WORDS),
            [("###", ""), (r"\[[^)]*\]", "")],
            email_rules(self.corrected),
            [(r"\d", " ")],
            literal_removal_rules(patterns.SIGNATURE_ARTIFACTS),
            NORMALIZATION_RULES,
        )
        return apply_rules(self.site_phrases(text), NORMALIZATION_RULES)

    def texts(self, tickets, contact_names=None):
        """Return the ``combined_text`` of each ticket, in input order."""
        contact_names = self.names(tickets) if contact_names is None else contact_names
        return [
            self.final(f"{self.summary(t)}. {self.description(t, contact_names)}.")
            for t in tickets
        ]
