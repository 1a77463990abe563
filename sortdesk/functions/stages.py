"""Row-level ticket cleaning stages, composed from the text rules.

The standard rules reproduce the text that existing models were trained on, including these quirks:
missing values become ``nan``, removing a hostname also removes the words after it, and a warning
banner can cause the whole message to be dropped. Pass ``corrected=True`` to fix these quirks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sortdesk.functions import patterns as P
from sortdesk.functions import text as T
from sortdesk.functions.expressions import if_else, let
from sortdesk.functions.phrases import SitePhrases

MISSING_TEXT = "nan"

# The phrase kinds that :func:`apply_site_phrases` matches verbatim.
_NOTICE_KINDS = ("early_footer", "footer", "renewal", "escalation")


def cell_to_text(value: Column, *, corrected: bool = False) -> Column:
    """Cast a value to string. Null becomes ``nan``, or an empty string under the corrected rules."""
    return F.coalesce(value.cast("string"), F.lit("" if corrected else MISSING_TEXT))


def normalize_contact_name(contact: Column, *, corrected: bool = False) -> Column:
    """Lowercase a contact for the name list. Under the corrected rules, a null contact stays null."""
    return F.lower(contact if corrected else cell_to_text(contact))


def preclean_body(description: Column, *, corrected: bool = False) -> Column:
    """Lowercase a body and strip delimiters and image placeholders, preserving line breaks."""
    return strip_layout(
        F.lower(cell_to_text(description, corrected=corrected)), corrected=corrected
    )


def strip_layout(body: Column, *, corrected: bool = False) -> Column:
    """Apply the :func:`preclean_body` rules to a body that is already a lowercase string."""
    body = T.strip_delimiters(body, keep_lines=True)
    if corrected:
        return T.strip_image_tags(
            T.strip_bullets(body), [tag.lower() for tag in P.IMAGE_TAGS]
        )
    return T.strip_image_tags(body, P.PLAIN_IMAGE_TAGS)


def scrub_text(
    text: Column, phrases: SitePhrases, *, corrected: bool = False
) -> Column:
    """Normalize text to one lowercase ASCII line without delimiters, emails, links, long numbers or form prompts."""

    def strip_delimiters_and_links(t: Column) -> Column:
        return T.strip_links(
            T.strip_emails(
                T.strip_delimiters(t, keep_lines=False), stop_at_space=corrected
            )
        )

    text = T.apply_with_prefilter(
        T.ascii_lower(text), P.DELIMITER_OR_LINK_PREFILTER, strip_delimiters_and_links
    )
    text = T.collapse_numbers_and_whitespace(text)
    return T.strip_greetings(T.strip_form_prompts(text, phrases))


def clean_message(
    message: Column, phrases: SitePhrases, *, corrected: bool = False
) -> Column:
    """Clean an extracted message: strip form prompts, scrub the text and truncate it at the sign-off."""
    without_prompts = T.strip_form_prompts(message, phrases)
    return T.truncate_at_signoff(
        scrub_text(without_prompts, phrases, corrected=corrected)
    )


def _strip_subject_prefix(subject: Column) -> Column:
    """Return the text after the first hyphen, or the text before it if nothing follows."""
    return T.apply_if(
        subject,
        lambda s: s.contains("-"),
        lambda s: F.when(
            F.rlike(s, F.lit(r"\A[^-]*+-\z")), F.substring_index(s, "-", 1)
        ).otherwise(F.regexp_replace(s, r"\A[^-]*+-", "")),
    )


def clean_summary(
    summary: Column, contact: Column, company: Column, *, corrected: bool = False
) -> Column:
    """Remove the sender's name, company and hyphen-delimited prefix from a subject line.

    The standard rules strip the prefix from the raw subject, so a subject with a prefix keeps its original case.
    """
    summary, contact, company = (
        cell_to_text(c, corrected=corrected) for c in (summary, contact, company)
    )
    if corrected:
        summary, contact, company = map(T.ascii_lower, (summary, contact, company))
        return T.trim(
            _strip_subject_prefix(F.replace(F.replace(summary, contact), company))
        )
    normalized = T.strip_non_ascii(F.replace(F.lower(summary), F.lit(MISSING_TEXT)))
    return T.trim(
        let(
            F.replace(F.replace(normalized, contact), company),
            lambda s: F.when(
                F.contains(s, F.lit("-")), _strip_subject_prefix(summary)
            ).otherwise(s),
        )
    )


def apply_site_phrases(
    text: Column, phrases: SitePhrases, *, corrected: bool = False
) -> Column:
    """Remove footers and normalize alert, renewal and escalation notices to their canonical forms."""
    text = T.replace_phrases(text, phrases.of_kind("early_footer"))
    text = T.normalize_alert(text, phrases, lower_case=corrected)
    text = T.replace_phrases(text, phrases.of_kind("footer"))
    return T.normalize_escalation(T.normalize_renewal(text, phrases), phrases)


def final_scrub(
    text: Column, phrases: SitePhrases, *, corrected: bool = False
) -> Column:
    """Strip addresses, bracketed text, digits and footers from the combined subject and body as the final stage."""
    notice_phrases = [
        phrase
        for kind in _NOTICE_KINDS
        for phrase, _ in phrases.of_kind(kind)
        if phrase is not None
    ]

    def strip_addresses_and_markup(t: Column) -> Column:
        stripped = T.strip_bracketed(
            T.strip_hashes(T.strip_locations(T.strip_postal_codes(t)))
        )
        # Place names are replaced with a space, which cannot create a new match for the subsequent rules.
        return if_else(
            t.rlike(P.ADDRESS_OR_MARKUP_PREFILTER),
            T.strip_emails(stripped, stop_at_space=corrected),
            T.strip_locations(t),
        )

    def needs_second_pass(t: Column) -> Column:
        is_alert = ~T.normalize_alert(t, phrases, lower_case=corrected).eqNullSafe(t)
        return (
            (t == "")
            | T.may_contain_any(t, notice_phrases)
            | is_alert
            | T.has_remaining_residue(t)
        )

    text = T.clean_residue(
        T.strip_signature_artifacts(
            T.strip_digits(let(text, strip_addresses_and_markup))
        )
    )
    return T.apply_if(
        text,
        needs_second_pass,
        lambda t: T.clean_residue(apply_site_phrases(t, phrases, corrected=corrected)),
    )
