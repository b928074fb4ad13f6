"""Column builders for message text: HTML stripping, links, search and classifier text.

All are built-in Catalyst expressions (regexp_replace, regexp_extract_all,
lower, concat), so they compile into whole-stage code and can be pruned when a
query does not need them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from baitscan import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def html_to_text(html: Column | str) -> Column:
    """Strip script and style blocks, turn <br> into a line feed, drop other tags.

    Entities such as &amp; stay encoded.  No pattern is tried after the last
    '>', where none can match: a text full of '<' would take quadratic time.
    """
    html = _col(html)
    tail = F.substring_index(html, ">", -1)
    text = F.regexp_replace(F.left(html, F.length(html) - F.length(tail)), config.HTML_BLOCK_PATTERN, "")
    text = F.regexp_replace(text, config.HTML_BREAK_PATTERN, "\n")
    text = F.replace(F.regexp_replace(text, config.HTML_TAG_PATTERN, ""), F.lit(f"<{config.OPEN_BLOCK_MARK}"), F.lit("<"))
    return F.concat(text, tail)


def body_text(body_part: Column | str = "body_part", body_is_html: Column | str = "body_is_html") -> Column:
    """Readable body: the chosen part, stripped of tags only when it is HTML in a multipart message."""
    return F.when(_col(body_is_html), html_to_text(body_part)).otherwise(_col(body_part))


def extract_links(text: Column | str) -> Column:
    """All http(s) URLs of ``text`` left to right, repeats kept; [] when none."""
    return F.coalesce(
        F.regexp_extract_all(_col(text), F.lit(config.LINK_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode white space included."""
    return F.btrim(_col(text), F.lit(config.WHITESPACE))


def search_text(subject: Column | str = "subject", body: Column | str = "body_text") -> Column:
    """The text keyword rules read: lower(subject or '') + ' ' + lower(body)."""
    return F.concat(F.lower(F.coalesce(_col(subject), F.lit(""))), F.lit(" "), F.lower(_col(body)))


def classifier_text(subject: Column | str = "subject", body: Column | str = "body_text") -> Column:
    """Subject and body joined by a space; the body alone when the subject is null or ''."""
    subj = _col(subject)
    return F.when(subj.isNull() | (subj == ""), _col(body)).otherwise(F.concat(subj, F.lit(" "), _col(body)))


def url_host(url: Column | str) -> Column:
    """Lower-cased host of a URL: the text after '://' up to '/', '?', '#' or the end."""
    return F.lower(F.regexp_extract(_col(url), r"://([^/?#]*)", 1))
