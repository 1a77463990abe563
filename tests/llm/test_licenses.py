"""Test license scanning against a word-by-word search and expressions against truth tables, using synthetic notices."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sortdesk.llm.license_expressions import (
    TERMS_BY_LABEL,
    Terms,
    evaluate,
    parse,
    tokenize,
)
from sortdesk.llm.licenses import EXCEPTIONS, NOTICES, LicenseScanner, is_reusable
from sortdesk.llm.queries import license_labels
from sortdesk.schema import InputError
from tests.llm import plain

DOCUMENT_SCHEMA = "doc_id bigint, text string"
BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
EXPRESSION_TREES = st.recursive(
    st.sampled_from(["cc0", "mit", "isc", "mpl-2", "gpl-3", "cc-by-nc"]),
    lambda trees: st.tuples(trees, st.sampled_from(["and", "or"]), trees),
)


def format_expression(tree, parent_op=None):
    """Format an expression tree, adding parentheses only where operator precedence requires them."""
    if isinstance(tree, str):
        return tree
    text = f"{format_expression(tree[0], tree[1])} {tree[1]} {format_expression(tree[2], tree[1])}"
    return f"({text})" if (tree[1], parent_op) == ("or", "and") else text


def is_satisfied(tree, accepted):
    if isinstance(tree, str):
        return tree in accepted
    return (all if tree[1] == "and" else any)(
        is_satisfied(operand, accepted) for operand in tree[::2]
    )


def scan(table, texts, scanner=None):
    return sorted(
        (scanner or LicenseScanner())
        .scan(table(enumerate(texts), DOCUMENT_SCHEMA))
        .collect()
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(tree=EXPRESSION_TREES)
def test_evaluate_selects_least_restrictive_satisfying_licenses(tree):
    choice = evaluate(parse(tokenize(format_expression(tree))))
    satisfying_terms = (
        max_terms
        for max_terms in Terms
        if is_satisfied(
            tree,
            {label for label in TERMS_BY_LABEL if TERMS_BY_LABEL[label] <= max_terms},
        )
    )
    assert choice.terms == min(satisfying_terms) == max(
        map(TERMS_BY_LABEL.get, choice.labels)
    ) and is_satisfied(tree, choice.labels)


@pytest.mark.parametrize(
    ("text", "expression", "terms"),
    [
        ("Apache-2.0 */", "apache-2", Terms.PERMISSIVE),
        ("MIT. And so on", "mit", Terms.PERMISSIVE),
        ("MIT) or not", "mit", Terms.PERMISSIVE),
        ("CC-BY-NC-SA-4.0-->", "cc-by-nc-sa", Terms.RESTRICTED),
        (
            "MIT OR GPL-3.0-only AND LicenseRef-Own",
            "mit OR gpl-3 AND licenseref-own",
            Terms.PERMISSIVE,
        ),
        (
            "(MIT OR GPL-3.0-only)AND LicenseRef-Own",
            "(mit OR gpl-3) AND licenseref-own",
            Terms.UNKNOWN,
        ),
        (
            "MIT and GPL-2.0+ with Classpath-exception-2.0",
            "mit AND gpl-2 WITH classpath-exception-2",
            2,
        ),
        (
            "GPL-2.0-or-later WITH Own-exception",
            "gpl-2 WITH own-exception",
            Terms.COPYLEFT,
        ),
    ],
)
def test_parses_and_evaluates_expressions(text, expression, terms):
    parsed = parse(tokenize(text))
    assert (str(parsed), evaluate(parsed).terms) == (expression, terms)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "+",
        "()",
        "OR MIT",
        "MIT AND",
        "(MIT",
        "(MIT ISC)",
        "(a OR b) WITH c",
        "a WITH (b)",
        "a WITH b WITH c",
    ],
)
def test_parse_returns_none_for_malformed_expressions(text):
    assert parse(tokenize(text)) is None


def test_combines_license_statements_into_one_expression(table):
    cases = {
        "Nothing is said. The commit license is not it.": (None, [], None),
        "// SPDX-License-Identifier: GPL-3.0 OR MIT\nOR ISC": (
            "gpl-3 OR mit",
            ["mit"],
            "permissive",
        ),
        "SPDX-License-Identifier: (MIT\nCC0 1.0": ("cc0", ["cc0"], "public_domain"),
        "All rights reserved": (
            "all-rights-reserved",
            ["all-rights-reserved"],
            "reserved",
        ),
        "CC BY-NC-SA 4.0": ("cc-by-nc-sa", ["cc-by-nc-sa"], "restricted"),
        "The GNU General Public License or, if you like, the MIT licence": (
            "gpl OR mit",
            ["mit"],
            "permissive",
        ),
        "GNU General Public License v2 or later. MIT License": (
            "gpl-2 AND mit",
            ["gpl-2", "mit"],
            "copyleft",
        ),
        "SPDX-License-Identifier: MIT OR GPL-3.0\nGNU General Public License v3\nPhotos: CC BY 4.0": (
            "(mit OR gpl-3) AND cc-by",
            ["cc-by", "mit"],
            "permissive",
        ),
    }
    actual = [
        (row.license_expression, row.chosen_licenses, row.license_terms)
        for row in scan(table, cases)
    ]
    assert actual == list(cases.values())
    scanned_df = LicenseScanner().scan(table(enumerate(cases), DOCUMENT_SCHEMA))
    assert {row.doc_id for row in scanned_df.where(is_reusable()).collect()} == {
        1,
        2,
        5,
        7,
    }
    assert {
        row.doc_id
        for row in scanned_df.where(
            ~is_reusable(Terms.COPYLEFT, unstated=True)
        ).collect()
    } == {3, 4}


def test_detects_licenses_in_file_headers(table):
    copyright_line = "Copyright (c) 2020 Acme. All rights reserved.\n"
    gpl = "GNU General Public License"
    cases = {
        copyright_line
        + "Redistribution and use in source and binary forms, with or without": (
            "bsd",
            "permissive",
        ),
        "SPDX-License-Identifier: Apache-2.0\n© Acme\nAll Rights Reserved": (
            "apache-2",
            "permissive",
        ),
        copyright_line
        + "word " * 30
        + "MIT License": ("all-rights-reserved AND mit", "reserved"),
        "Text: CC BY 4.0. Photos: all rights reserved": (
            "cc-by AND all-rights-reserved",
            "reserved",
        ),
        copyright_line
        + "SPDX-License-Identifier: (MIT": ("all-rights-reserved", "reserved"),
        f"{gpl} as published by the Free Software Foundation; either version 3. See the {gpl}": (
            "gpl-3",
            "copyleft",
        ),
        f"SPDX-License-Identifier: GPL-2.0 OR MIT\nSee the {gpl}": (
            "gpl-2 OR mit",
            "permissive",
        ),
        f"{gpl} v2 or later, with the Classpath Exception": (
            "gpl-2 WITH classpath-exception-2",
            "weak_copyleft",
        ),
        f"{gpl} v2, without the Classpath Exception": ("gpl-2", "copyleft"),
        "Apache License 2.0 with LLVM Exceptions, or CC0 1.0": (
            "apache-2 WITH llvm-exception OR cc0",
            "public_domain",
        ),
        "It stopped with a classpath exception": (None, None),
    }
    actual = scan(table, cases)
    assert [(row.license_expression, row.license_terms) for row in actual] == list(
        cases.values()
    )
    assert actual[0].licenses == ["all-rights-reserved", "bsd"]


def test_random_statements_produce_consistent_expressions(table):
    rng = random.Random(5)
    phrases = [variants[0] for variants in (NOTICES | EXCEPTIONS).values()]
    fragments = (
        phrases
        + [
            "or",
            "with",
            "copyright",
            "all rights reserved",
            "SPDX-License-Identifier:",
            "(",
            "\n",
        ]
        * 5
    )
    for row in scan(
        table,
        [" ".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3000)],
    ):
        assert (
            bool(row.licenses)
            == bool(row.license_expression)
            == bool(row.chosen_licenses)
        )
        assert set(row.chosen_licenses) <= set(row.licenses)


def test_finds_all_phrase_matches_with_byte_offsets(table):
    rng = random.Random(3)
    phrases = [phrase for variants in NOTICES.values() for phrase in variants]
    fragments = [
        *phrases,
        *BASE_LICENSE_PHRASES,
        "cc by",
        "CC",
        "mit",
        "É",
        "ſ",
        "\u00a0",
        "20",
        "_",
        "\x7f",
        "\x00",
    ]
    raw_texts = (
        "".join(rng.choice(fragments) + rng.choice(["", " ", " "]) for _ in range(12))
        for _ in range(300)
    )
    texts = [
        raw_text.title().replace(" ", rng.choice([" ", ",\n", "-"]))
        for raw_text in raw_texts
    ]
    for row in scan(table, texts):
        n_words, matches = plain.find_license_notices(row.text, phrases)
        assert row.n_words == n_words
        assert sorted((notice.word, notice.phrase) for notice in row.notices) == sorted(
            matches
        )
        for notice in row.notices:
            matched_text = row.text.encode()[notice.begin : notice.end].decode()
            assert (
                plain.find_license_notices(matched_text, [notice.phrase])[1]
                == [(0, notice.phrase)]
                and matched_text[-1].isalnum()
            )
    assert NOTICES.keys() <= TERMS_BY_LABEL.keys()


def test_handles_edge_case_rows(table):
    tag = "SPDX-License-Identifier: "
    nested_expr = "(" * 50_000 + "MIT" + ")" * 50_000
    long_expr = " AND ".join(f"own{i}" for i in range(50_000))
    texts = [
        None,
        "",
        "word " * 500_000 + "cc by nc",
        tag + nested_expr,
        tag + long_expr,
        (tag + "MIT ") * 20_000,
        tag,
    ]
    actual = scan(table, texts)
    assert [(row.n_words, row.licenses, row.license_score) for row in actual[:2]] == [
        (0, [], 0)
    ] * 2
    assert (actual[2].notices[0].word, actual[2].license_score) == (500_000, 0.875)
    assert [(len(row.tags), len(row.licenses)) for row in actual[3:]] == [
        (1, 1),
        (1, 50_000),
        (20_000, 1),
        (1, 0),
    ]
    duplicates_df = table(
        [(None, "cc by nc", "mine")] * 2, DOCUMENT_SCHEMA + ", licenses string"
    )
    assert (
        LicenseScanner().scan(duplicates_df).select("doc_id", "licenses").collect()
        == [(None, ["cc-by-nc"])] * 2
    )
    assert LicenseScanner().scan(duplicates_df.limit(0)).collect() == []


def test_custom_notices(table):
    scanner = LicenseScanner(
        {"in-house": ["For staff ONLY!"]}, {"in-house": Terms.RESTRICTED}
    )
    actual = scan(table, ["for staff, only", "MIT license"], scanner)
    assert [row.license_terms for row in actual] == ["restricted", None]
    for notices in {"two words": ["a"]}, {"or": ["a"]}, {"own": ["..."]}:
        with pytest.raises(InputError):
            LicenseScanner(notices)


def test_license_labels_match_reference_on_sample_documents(spark, data_dir, documents):
    actual = license_labels(spark, data_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(documents) and any(
        row.n_base for row in actual
    )
    for row in actual:
        n_words, matches = plain.find_license_notices(
            documents[row.doc_id]["text"], BASE_LICENSE_PHRASES
        )
        starts = [start for start, _ in matches]
        labels = sorted({BASE_LICENSE_PHRASES[phrase] for _, phrase in matches})
        assert row[1:5] == (
            n_words,
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(labels)
        assert set(labels) <= set(row.labels.split(",")) and (
            0 < row.score <= 1 if row.labels else row.score == 0
        )
