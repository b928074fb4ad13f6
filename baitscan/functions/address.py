"""Mail addresses in decoded headers (Column expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quoted names and comments, which can hold anything, an '@' or a comma included.
ASIDES = r'"(?:[^"\\]|\\.)*+"|\([^()]*+\)'
MAILBOX = rf"(?:{ASIDES}|[^,;])++"


def _first_mailbox(header: Column | str) -> Column:
    """The part of a header that holds its first mail address and the name beside it."""
    mailboxes = F.regexp_extract_all(F.col(header) if isinstance(header, str) else header, F.lit(MAILBOX), 0)
    return F.get(F.filter(mailboxes, lambda mailbox: F.regexp_replace(mailbox, ASIDES, " ").rlike(r"[^\s<>@]@[^\s<>@]")), F.lit(0))


def first_address(header: Column | str) -> Column:
    """A header's first mail address in lower case, or null if it has none.

    An address in angle brackets counts before one in the name beside it.
    """
    first = F.regexp_replace(_first_mailbox(header), ASIDES, " ")
    bracketed = F.regexp_extract(first, r"<\s*([^\s<>@]+@[^\s<>@]+)\s*>", 1)
    return F.lower(F.coalesce(F.nullif(bracketed, F.lit("")), F.regexp_extract(first, r"[^\s<>@]+@[^\s<>@]+", 0)))


def first_name(header: Column | str) -> Column:
    """The name shown with a header's first mail address, or null if it has none.

    It is in lower case, without quotes around it, and each run of white space is
    one blank.
    """
    shown = F.regexp_extract(_first_mailbox(header), r"(?s)^(.*)<[^<>]*>", 1)
    spaced = lambda text: F.btrim(F.regexp_replace(text, r"(?U)\s+", " "))
    return F.nullif(F.lower(spaced(F.regexp_replace(spaced(shown), r'(?s)^"(.*)"$', "$1"))), F.lit(""))


def address_domain(address: Column | str) -> Column:
    """The part of a mail address after its '@'."""
    return F.substring_index(address, "@", -1)


def first_domain(header: Column | str) -> Column:
    """The lower-case domain of a header's first mail address, or null if it has none."""
    return address_domain(first_address(header))


def domains_differ(one: Column | str, other: Column | str) -> Column:
    """True if both domains are known and differ."""
    one, other = (F.col(x) if isinstance(x, str) else x for x in (one, other))
    return F.coalesce(one != other, F.lit(False))
