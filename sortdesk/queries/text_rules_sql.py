"""DuckDB reference SQL for the text rules, used to validate the Spark queries.

A step is a SQL expression that rewrites the ``text`` column. The regex patterns are written in their
basic form, without the performance guards added for Java's regex engine.
"""

from collections.abc import Iterable

from sortdesk.functions import patterns

_SPACES = r"\t-\r\x1c-\x20\x85\p{Z}"
SPACE, NON_SPACE = f"[{_SPACES}]", f"[^{_SPACES}]"
_DELIMITER = rf"\*|--+|{SPACE}-|-{SPACE}|/"
_PHONE = r"\p{Nd}{3}[ ().-]*\p{Nd}{3}[ ().-]*\p{Nd}{4}"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def substitute(pattern: str, replacement: str, text: str = "text") -> str:
    return f"regexp_replace({text}, {_quote_literal(pattern)}, {_quote_literal(replacement)}, 'g')"


def replace_with_space(literals: Iterable[str]) -> str:
    return f"list_reduce([{', '.join(map(_quote_literal, literals))}], lambda t, literal: replace(t, literal, ' '), text)"


def fold_phrases(kind: str, step: str = "replace(t[1], p[1], p[2])") -> str:
    """Build SQL that folds ``step`` over the [phrase, replacement] pairs ``p`` of ``kind``; ``t[1]`` is the accumulator."""
    return f"list_reduce([p[:2] FOR p IN phrases IF p[3] = '{kind}'], lambda t, p: [{step}], [text])[1]"


def unicode_lower(text: str = "text") -> str:
    """Build SQL for full Unicode lowercasing; DuckDB's ``lower`` mishandles the dotted capital I and the final sigma."""
    final_sigma = substitute(r"([\p{Lu}\p{Ll}])Σ($|[^\p{Lu}\p{Ll}])", r"\1ς\2", text)
    return f"lower(replace({final_sigma}, 'İ', 'i̇'))"


def trim_whitespace(text: str) -> str:
    return substitute(f"^{SPACE}+|{SPACE}+$", "", text)


def strip_non_ascii(text: str) -> str:
    return substitute(r"[^\x00-\x7f]", "", text)


def strip_subject_prefix(subject: str) -> str:
    after_hyphen = f"substr({subject}, strpos({subject}, '-') + 1)"
    return f"if({after_hyphen} = '', split_part({subject}, '-', 1), {after_hyphen})"


def build_rewrite_query(
    input_expr: str, steps: Iterable[str], source: str = "tickets", name: str = "text"
) -> str:
    """Build a query that applies ``steps`` to ``input_expr`` over ``source``, selecting ``row_id`` and the result as ``name``."""
    phrases_sql = "SELECT coalesce(list([phrase, replacement, kind] ORDER BY phrase_id), []) FROM site_phrases"
    stages = [
        f"SELECT row_id, ({phrases_sql}) AS phrases, {input_expr} AS text FROM {source}"
    ]
    stages += (
        f"SELECT row_id, phrases, {step} AS text FROM step_{index}"
        for index, step in enumerate(steps)
    )
    ctes = ",\n".join(
        f"step_{index} AS ({stage})" for index, stage in enumerate(stages)
    )
    return f"WITH {ctes}\nSELECT row_id, text AS {name} FROM step_{len(stages) - 1}"


def join_on_row_id(left: str, right: str) -> str:
    return f"SELECT * FROM ({left}) JOIN ({right}) USING (row_id)"


PRECLEAN_STEPS = [unicode_lower(), substitute(_DELIMITER, " ")]
SIGNOFF_STEPS = [
    f"list_reduce({list(patterns.SIGNOFF_MARKERS)}, lambda t, marker: split_part(t, marker, 1), text)"
]
ADDRESS_STEPS = [
    substitute(
        f"LDL({SPACE}*|-)DLD|L D L D L D".replace("L", "[A-Za-z]").replace(
            "D", "[0-9]"
        ),
        "",
    ),
    replace_with_space(patterns.ADDRESS_WORDS),
]
TIDY_STEPS = [
    substitute(r" (- )+ | \.+ | (\+ )+ | {3}", " "),
    substitute(r" [^\n] [^\n] ", ""),
    "replace(replace(text, '..', ''), '. .', '.')",
    substitute(SPACE + "{2,}", " "),
    "replace(text, ' .', '')",
]
MAIL_ARTIFACT_STEPS = [
    unicode_lower(),
    fold_phrases("banner", "replace(t[1], p[1], '')"),
    substitute(r"\.".join(["(25[0-5]|2[0-4][0-9]|[01]?[0-9][0-9]?)"] * 4), ""),
    substitute(r"(?m)^(from|sent|to|cc|bcc|subject|importance):[^\n]*", ""),
    substitute(r"[a-z0-9_.+-]+@[a-z0-9-]+\.[a-z0-9.-]+", ""),
    substitute(r"\[[^\n]*?\]", ""),
    substitute(r"\p{Nd}[ ().-]*" + _PHONE, ""),
    substitute(_PHONE, ""),
]


def email_steps(corrected: bool) -> list[str]:
    url_path_pattern = r"[/\p{L}\p{N}_.-]*" if corrected else r"[/\p{L}\p{N}_ .-]*"
    return [
        substitute(r"(https?://)?[\p{Nd}a-z.-]+\.[a-z.]{2,6}" + url_path_pattern, ""),
        substitute(f"{NON_SPACE}*@{NON_SPACE}*{SPACE}?", " "),
    ]


def scrub_steps(corrected: bool = False) -> list[str]:
    return [
        strip_non_ascii(unicode_lower()),
        substitute(r"\n|" + _DELIMITER, " "),
        *email_steps(corrected),
        substitute(
            r"(https?://)?[-a-zA-Z0-9.]{2,256}\.[a-z]{2,4}\b(/[-a-zA-Z0-9@:%_+.~#?&/=]*)?",
            " ",
        ),
        substitute(rf"{SPACE}*?www\.{NON_SPACE}*\.[A-Za-z]{{2,5}}{SPACE}*", " "),
        substitute(r"\d{3,}", " "),
        substitute(SPACE + "{2,}", " "),
        fold_phrases("form_prompt"),
        replace_with_space(patterns.COMMON_GREETINGS),
    ]


def site_phrase_steps(corrected: bool = False) -> list[str]:
    replace_notice_expr = r"regexp_replace(t[1], '( -[A-z]{3}- )?' || regexp_escape(p[1]), replace(p[2], '\', '\\'), 'g')"
    return [
        fold_phrases("early_footer"),
        fold_phrases(
            "alert",
            f"if(contains(t[1], {'lower(p[1])' if corrected else 'p[1]'}), p[2], t[1])",
        ),
        fold_phrases("footer"),
        fold_phrases(
            "renewal", f"if(contains(t[1], p[1]), {replace_notice_expr}, t[1])"
        ),
        "if(text = '', 'renewal', text)",
        fold_phrases("escalation"),
    ]


def final_steps(corrected: bool = False) -> list[str]:
    return [
        *ADDRESS_STEPS,
        substitute(r"\[[^)]*\]", "", "replace(text, '###', '')"),
        *email_steps(corrected),
        substitute(r"\p{Nd}", " "),
        replace_with_space(patterns.SIGNATURE_ARTIFACTS),
        *TIDY_STEPS,
        *site_phrase_steps(corrected),
        *TIDY_STEPS,
    ]


_BODY = "initial_description"
_SUBJECT_AND_BODY = f"concat(summary, '. ', {unicode_lower(_BODY)})"

PRECLEANED_BODIES = build_rewrite_query(
    f"coalesce({_BODY}, 'nan')",
    [*PRECLEAN_STEPS, replace_with_space(patterns.PLAIN_IMAGE_TAGS)],
)

BODIES_WITHOUT_FORM_PROMPTS = join_on_row_id(
    build_rewrite_query(
        unicode_lower(_BODY), [fold_phrases("form_prompt")], name="no_prompts"
    ),
    build_rewrite_query(
        unicode_lower(_BODY),
        [fold_phrases("form_prompt"), replace_with_space(patterns.COMMON_GREETINGS)],
        name="no_greetings",
    ),
)

SCRUBBED_BODIES = build_rewrite_query(_BODY, scrub_steps())

BODIES_CUT_AT_SIGNOFF = f"""
SELECT row_id, text, text <> {unicode_lower(_BODY)} AS was_cut
FROM ({build_rewrite_query(unicode_lower(_BODY), SIGNOFF_STEPS)}) JOIN tickets USING (row_id)
"""

CLEAN_SUMMARIES = f"""
SELECT row_id, {trim_whitespace(f"if(contains(plain, '-'), {strip_subject_prefix('raw')}, plain)")} AS summary
FROM (
    SELECT row_id, coalesce(summary, 'nan') AS raw,
           {strip_non_ascii(f"replace({unicode_lower('raw')}, 'nan', '')")} AS lower_ascii,
           replace(replace(lower_ascii, coalesce(contact_name, 'nan'), ''), coalesce(company_name, 'nan'), '') AS plain
    FROM tickets
)
"""

BODIES_WITHOUT_ADDRESSES = build_rewrite_query(unicode_lower(_BODY), ADDRESS_STEPS)

TIDIED_BODIES = join_on_row_id(
    build_rewrite_query(
        _BODY, [replace_with_space(patterns.SIGNATURE_ARTIFACTS)], name="no_noise"
    ),
    build_rewrite_query(
        _BODY,
        [replace_with_space(patterns.SIGNATURE_ARTIFACTS), *TIDY_STEPS],
        name="tidy",
    ),
)

TEXTS_AFTER_SITE_PHRASES = build_rewrite_query(_SUBJECT_AND_BODY, site_phrase_steps())

TEXTS_AFTER_FINAL_SCRUB = build_rewrite_query(
    f"{_SUBJECT_AND_BODY} || '.'", final_steps()
)

BODIES_WITHOUT_MAIL_ARTIFACTS = build_rewrite_query(_BODY, MAIL_ARTIFACT_STEPS)

BODIES_WITHOUT_PUNCTUATION = join_on_row_id(
    build_rewrite_query(
        _BODY, [substitute(r"[^\p{L}\p{N}_!'?,.:()]+", " ")], name="keep_sentence_marks"
    ),
    build_rewrite_query(
        _BODY, [substitute(r"[^\p{L}\p{N}_!']+", " ")], name="keep_words"
    ),
)

BODIES_WITHOUT_LAYOUT_MARKS = build_rewrite_query(
    _BODY, [replace_with_space([*patterns.BULLETS, *patterns.IMAGE_TAGS, "\\"])]
)
