"""DuckDB reference SQL for end-to-end ticket cleaning, used to validate the Spark queries."""

from sortdesk.functions import patterns
from sortdesk.queries import text_rules_sql as rules
from sortdesk.queries.text_rules_sql import (
    unicode_lower,
    build_rewrite_query,
    join_on_row_id,
    trim_whitespace,
)


def _line_starts_with(
    line: str, leading_words: tuple[str, ...], exact_lines: tuple[str, ...]
) -> str:
    trimmed = trim_whitespace(line)
    return f"({trimmed} IN {('', *exact_lines)} OR contains({line}, '|') OR split_part({trimmed}, ' ', 1) IN {leading_words})"


def _is_greeting(line: str) -> str:
    return _line_starts_with(line, patterns.GREETING_WORDS, patterns.GREETING_LINES)


def _is_flagged(line: str) -> str:
    return f"({_is_greeting(line)} OR {_line_starts_with(line, patterns.HEADER_WORDS, patterns.CLOSING_LINES)})"


def _blocks(bodies_sql: str) -> str:
    return rf"""(
        SELECT row_id, block_no, regexp_split_to_array(block, '\n|\r') AS lines,
               regexp_split_to_array(lines[1], '[,.!]') AS parts, {trim_whitespace("split_part(lines[1], ',', 1)")} AS head
        FROM (
            SELECT row_id, unnest(blocks) AS block, (generate_subscripts(blocks, 1) - 1)::INTEGER AS block_no
            FROM (SELECT row_id, regexp_split_to_array(text, '\n\n|\r\n') AS blocks FROM ({bodies_sql}))
        )
    )"""


def _messages_sql(bodies_sql: str, contact_name_expr: str) -> str:
    return f"""
        SELECT row_id, string_agg(' ' || CASE
            WHEN NOT {_is_flagged("lines[1]")} AND head NOT IN (SELECT {contact_name_expr} AS name FROM tickets WHERE name IS NOT NULL)
                THEN array_to_string(lines, ' ')
            WHEN {_is_greeting("lines[1]")} AND len(parts) <= 2 AND len(lines) > 1 AND NOT {_is_flagged("lines[2]")}
                THEN array_to_string(lines[2:], ' ')
            WHEN {_is_greeting("lines[1]")} AND len(parts) > 2 AND NOT {_is_flagged("parts[2]")}
                THEN array_to_string(parts[2:], ' ')
            ELSE '' END, '' ORDER BY block_no) AS body
        FROM {_blocks(bodies_sql)} GROUP BY row_id
    """


def _descriptions_sql(messages_sql: str, corrected: bool) -> str:
    steps = [
        rules.fold_phrases("form_prompt"),
        *rules.scrub_steps(corrected),
        *rules.SIGNOFF_STEPS,
    ]
    return build_rewrite_query("body", steps, f"({messages_sql})", "description")


def _with_combined_text(
    summaries_sql: str, descriptions_sql: str, corrected: bool
) -> str:
    joined_sql = f"({join_on_row_id(summaries_sql, descriptions_sql)})"
    combined_sql = build_rewrite_query(
        "summary || '. ' || description || '.'",
        rules.final_steps(corrected),
        joined_sql,
        "combined_text",
    )
    return f"({join_on_row_id('FROM tickets', combined_sql)})"


def _to_lower_ascii(column: str) -> str:
    return rules.strip_non_ascii(unicode_lower(f"coalesce({column}, '')"))


_CONTACT_NAME = unicode_lower("coalesce(contact_name, 'nan')")
_BLOCKS = _blocks(rules.PRECLEANED_BODIES)

BODY_LINES = f"""
SELECT *, {_is_greeting("line")} AS is_greeting, {_is_flagged("line")} AS is_flagged
FROM (
    SELECT row_id, block_no, (generate_subscripts(lines, 1) - 1)::INTEGER AS line_no, unnest(lines) AS line
    FROM {_BLOCKS}
)
"""

CONTACT_NAME_BLOCKS = f"""
SELECT row_id, block_no, head AS name, head = {_CONTACT_NAME} AS own_contact
FROM {_BLOCKS} JOIN tickets USING (row_id) WHERE head IN (SELECT {_CONTACT_NAME} FROM tickets)
"""

MESSAGES = _messages_sql(rules.PRECLEANED_BODIES, _CONTACT_NAME)

CLEAN_DESCRIPTIONS = _descriptions_sql(MESSAGES, corrected=False)

_STANDARD_TEXTS = _with_combined_text(
    rules.CLEAN_SUMMARIES, CLEAN_DESCRIPTIONS, corrected=False
)

_CORRECTED_MARKS = (*patterns.BULLETS, *map(str.lower, patterns.IMAGE_TAGS))
_CORRECTED_BODIES = build_rewrite_query(
    "coalesce(initial_description, '')",
    [
        *rules.MAIL_ARTIFACT_STEPS,
        *rules.PRECLEAN_STEPS,
        rules.replace_with_space(_CORRECTED_MARKS),
    ],
)
_CORRECTED_SUMMARIES = f"""
SELECT row_id, {trim_whitespace(rules.strip_subject_prefix("plain"))} AS summary
FROM (
    SELECT row_id,
           replace(replace({_to_lower_ascii("summary")}, {_to_lower_ascii("contact_name")}, ''), {_to_lower_ascii("company_name")}, '') AS plain
    FROM tickets
)
"""
_CORRECTED_DESCRIPTIONS = _descriptions_sql(
    _messages_sql(_CORRECTED_BODIES, unicode_lower("contact_name")), corrected=True
)
_CORRECTED_TEXTS = _with_combined_text(
    _CORRECTED_SUMMARIES, _CORRECTED_DESCRIPTIONS, corrected=True
)

_LABEL_COLUMNS = """
    sr_impact_recid - 1 AS impact, sr_severity_recid - 1 AS severity, sr_board_recid AS board, source,
    if(source = 'Email Connector', 1, 0) AS email_connector, if(source = 'DeskDirector', 1, 0) AS deskdirector,
    if(source = 'Email', 1, 0) AS email, if(source = 'Renewal', 1, 0) AS renewal,
    if(source = 'Escalation', 1, 0) AS escalation,
    if(board = 36, 1, 0) AS brd36, if(board = 41, 1, 0) AS brd41, if(board = 43, 1, 0) AS brd43,
    if(sr_severity_recid >= 1, 1, 0) AS low_vs_medhigh, if(sr_severity_recid = 2, 1, 0) AS lowmed_vs_high
"""

ENCODED_LABELS = f"SELECT row_id, {_LABEL_COLUMNS} FROM tickets"

CLEAN_TICKETS = f"SELECT row_id, combined_text, {_LABEL_COLUMNS} FROM {_STANDARD_TEXTS}"

CORRECTED_TICKETS = f"""
SELECT row_id, combined_text,
       if(sr_severity_recid >= 2, 1, 0) AS low_vs_medhigh, if(sr_severity_recid = 3, 1, 0) AS lowmed_vs_high
FROM {_CORRECTED_TEXTS}
"""

TICKET_PREVIEW = f"""
SELECT row_id, summary, initial_description, source, combined_text FROM {_STANDARD_TEXTS} ORDER BY row_id LIMIT 5
"""

BOARD_INPUTS = f"""
SELECT row_id, coalesce(array_to_string(words[:512], ' '), '') AS text, len(words)::INTEGER AS word_count,
       CASE sr_board_recid WHEN 36 THEN 0 WHEN 41 THEN 1 WHEN 43 THEN 2 END AS board_index
FROM (SELECT *, regexp_extract_all(combined_text, '{rules.NON_SPACE}+') AS words FROM {_STANDARD_TEXTS})
"""


def _normalize_words(text: str) -> str:
    lower_ascii = rf"regexp_replace({unicode_lower(text)}, '[^\x00-\x7F]', '', 'g')"
    return f"trim(regexp_replace({lower_ascii}, '[^a-z]+', ' ', 'g'))"


LEAKED_NAMES = f"""
WITH texts AS MATERIALIZED (
    SELECT row_id, ' ' || {_normalize_words("combined_text")} || ' ' AS text,
           {_normalize_words("contact_name")} AS contact, {_normalize_words("company_name")} AS company
    FROM {_STANDARD_TEXTS}
), names AS (SELECT 'contact' AS kind, contact AS name FROM texts UNION SELECT 'company', company FROM texts)
SELECT row_id, kind, name,
       len([place FOR place IN range(length(text)) IF text[place + 1:place + length(name) + 2] = ' ' || name || ' '])
           AS n_occurrences,
       name IS NOT DISTINCT FROM if(kind = 'contact', contact, company) AS own_name
FROM texts JOIN names ON name != '' AND contains(text, ' ' || name || ' ')
"""

LABEL_ERRORS = """
SELECT row_id, ticketnbr, target, label, if(label IS NULL, 'missing', 'out_of_domain') AS reason
FROM (
    SELECT row_id, ticketnbr, 'board' AS target, sr_board_recid AS label, label IN (36, 41, 43) AS known FROM tickets
    UNION ALL SELECT row_id, ticketnbr, 'severity', sr_severity_recid, sr_severity_recid IN (1, 2, 3) FROM tickets
    UNION ALL SELECT row_id, ticketnbr, 'impact', sr_impact_recid, sr_impact_recid IN (1, 2, 3) FROM tickets
)
WHERE known IS NOT TRUE
"""

TEXT_PROFILE = f"""
SELECT sr_board_recid AS board, sr_severity_recid - 1 AS severity, count(*) AS n,
       sum(length(combined_text))::DOUBLE / n AS mean_length, max(length(combined_text))::INTEGER AS max_length
FROM {_STANDARD_TEXTS} GROUP BY 1, 2
"""

CLEANING_LOSS = f"""
SELECT s.source, count(*) AS n,
       sum(length(concat(s.summary, s.initial_description)))::BIGINT AS raw_chars,
       sum(length(s.combined_text))::BIGINT AS clean_chars,
       count(*) FILTER (
           regexp_matches(s.initial_description, '[A-Za-z]') AND NOT regexp_matches(description, '[A-Za-z]')
       ) AS n_body_lost,
       count(*) FILTER (s.combined_text = 'renewal') AS n_fallback,
       count(*) FILTER (s.combined_text <> c.combined_text) AS n_changed_by_correction
FROM {_STANDARD_TEXTS} s JOIN {_CORRECTED_TEXTS} c USING (row_id) JOIN ({CLEAN_DESCRIPTIONS}) USING (row_id) GROUP BY s.source
"""

PHRASE_USAGE = f"""
SELECT phrase_id, kind, count(text) AS n_tickets,
       coalesce(sum(len(string_split(text, {unicode_lower("phrase")})) - 1), 0)::BIGINT AS n_occurrences,
       count(DISTINCT company_name) AS n_companies
FROM site_phrases
LEFT JOIN (SELECT company_name, {unicode_lower("concat(summary, '. ', initial_description)")} AS text FROM tickets)
    ON contains(text, {unicode_lower("phrase")})
GROUP BY phrase_id, kind
"""
