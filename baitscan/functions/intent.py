"""Keyword intent of a message as Column expressions.

The intent record is a struct of five fields:

``claimed_identity``   first team phrase, in lexicon order, found in the text
``requested_action``   passage around the first action keyword, in lexicon order
``urgency_signals``    every urgency keyword found, in lexicon order
``authority_signals``  every authority keyword found, in lexicon order
``payload_targets``    the message's links

Matching is plain substring search on the search text (see
``text.search_text``), with no word boundaries, so 'hr' is found in 'three'.
Each lexicon is unrolled into one ``contains``/``instr`` per term: those
compile into whole-stage code, while higher-order lambdas would not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from baitscan import config
from baitscan.functions.text import strip_whitespace

INTENT_TYPE = T.StructType(
    [
        T.StructField("claimed_identity", T.StringType()),
        T.StructField("requested_action", T.StringType()),
        T.StructField("urgency_signals", T.ArrayType(T.StringType())),
        T.StructField("authority_signals", T.ArrayType(T.StringType())),
        T.StructField("payload_targets", T.ArrayType(T.StringType())),
    ]
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def terms_found(text: Column | str, terms: Sequence[str]) -> Column:
    """Terms of ``terms`` that occur in ``text``, once each, in lexicon order.

    Built as a concatenation of one- or zero-element arrays rather than a
    filtered array, so the expression has no lambda and stays in generated code.
    """
    t = _col(text)
    none = F.array().cast("array<string>")
    return F.concat(*[F.when(t.contains(term), F.array(F.lit(term))).otherwise(none) for term in terms])


def urgency_signals(text: Column | str) -> Column:
    return terms_found(text, config.URGENCY_TERMS)


def authority_signals(text: Column | str) -> Column:
    return terms_found(text, config.AUTHORITY_TERMS)


def claimed_identity(text: Column | str, phrases: Sequence[str] = config.IDENTITY_PHRASES) -> Column:
    """First phrase (lexicon order) found in ``text``, title-cased; null when none."""
    t = _col(text)
    return F.coalesce(*[F.when(t.contains(p), F.lit(p.title())) for p in phrases], F.lit(None).cast("string"))


def requested_action(text: Column | str, terms: Sequence[str] = config.ACTION_TERMS) -> Column:
    """Passage of ``text`` around the first action keyword (lexicon order); null when none.

    With p the 1-based position of the keyword's first occurrence, the passage
    runs from max(1, p - 20) up to but excluding p + 50, stripped of white space.
    """
    t = _col(text)
    pos = F.coalesce(*[F.nullif(F.instr(t, term), F.lit(0)) for term in terms])
    start = F.greatest(F.lit(1), pos - config.ACTION_CONTEXT_BEFORE)
    passage = F.substring(t, start, pos + config.ACTION_CONTEXT_AFTER - start)
    return F.when(pos.isNotNull(), strip_whitespace(passage))


def heuristic_intent(text: Column | str, links: Column | str) -> Column:
    """The keyword intent struct of a message from its search text and links."""
    return F.struct(
        claimed_identity(text).alias("claimed_identity"),
        requested_action(text).alias("requested_action"),
        urgency_signals(text).alias("urgency_signals"),
        authority_signals(text).alias("authority_signals"),
        F.coalesce(_col(links), F.array().cast("array<string>")).alias("payload_targets"),
    )
