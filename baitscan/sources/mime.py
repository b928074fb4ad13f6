"""Raw RFC 5322 bytes to message fields, as one Arrow-batched pass on executors.

Spark has no MIME decoder, so this is the one place where Python touches each
message: the standard library's ``email`` parser (default policy) walks the
MIME tree, decodes headers and transfer encodings, and hands back flat columns.
Everything after it (HTML stripping, link extraction, intent, scoring) is
built-in Spark expressions, so the Python step stays a narrow per-row helper
inside a ``mapInArrow`` stage: no shuffle, no driver round trip.

Output of the pass, added to the columns that are passed through:

``sender``       the From header as the parser renders it, '' when absent
``reply_to``, ``return_path``, ``subject``, ``date``
                 first header of that name, '' when present but empty, else null;
                 a parseable Date comes back re-rendered in RFC 5322 form
``body_part``    the chosen body part decoded as UTF-8 with bad bytes dropped:
                 the first non-empty text/plain or text/html part depth-first,
                 or the whole payload of a single-part message
``body_is_html`` true when that part is HTML inside a multipart message, the
                 only case in which the body is later stripped of tags
``attachments``  (filename, mime_type) of parts whose Content-Disposition
                 contains lower-case 'attachment' and that have a file name
``html_parts``   (optional) every text/html part, decoded, in depth-first order
``parse_error``  null, or what is wrong with the input, the first that applies:
                 ``empty`` (white space only), ``no_header`` (its first line is
                 no header field), ``error`` (a header or part could not be
                 read; the other headers are kept) or ``bad_text`` (the body
                 part is not valid UTF-8)

Input that is not mail (empty, or bytes in which the parser finds no header
and no mbox envelope line) yields sender '' , null headers and an empty body;
with ``headerless_text`` its text is the body.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from email import message_from_bytes
from email import policy as email_policy
from email.parser import BytesHeaderParser

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from baitscan.config import OPEN_BLOCK_MARK

# Ship this module's functions to Python workers by value, so executors need
# only the standard library and pyarrow, not an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARSE_PARTITIONS = "spark.baitscan.parsePartitions"
# A task parses about this many bytes at once; each message counts ROW_BYTES more.
BYTES_AT_ONCE = 1 << 22
ROW_BYTES = 1 << 14
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 500
HEADER_FIELDS = ("reply_to", "return_path", "subject", "date")
_RENDER = email_policy.default
_HEADER_CLASSES: dict = {}
# The default policy joins a stored header value's lines before parsing it.
_LINE_BREAKS = re.compile(r"\n|\r")
_HEADER_NAMES = {
    "sender": "From",
    "reply_to": "Reply-To",
    "return_path": "Return-Path",
    "subject": "Subject",
    "date": "Date",
}

ATTACHMENT_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("filename", T.StringType()),
            T.StructField("mime_type", T.StringType()),
        ]
    ),
    containsNull=False,
)

_ARROW_ATTACHMENTS = pa.list_(
    pa.struct([pa.field("filename", pa.string()), pa.field("mime_type", pa.string())])
)


_STARTS_WITH_HEADER = re.compile(rb"(?:From [^\r\n]*(?:\r\n|\r|\n))?[!-9;-~]+:")
_SURROGATES = re.compile("[\ud800-\udfff]")
_BLOCK_ENDS = {kind: re.compile(f"</{kind}>", re.IGNORECASE) for kind in ("script", "style")}


def _decode(payload: bytes | None) -> str:
    return payload.decode("utf-8", errors="ignore") if payload else ""


def _encodable(value):
    """``value`` with the marks of undecodable bytes replaced, which no UTF-8 column can hold."""
    if isinstance(value, str):
        return _SURROGATES.sub("\ufffd", value)
    if isinstance(value, list):
        return [_encodable(item) for item in value]
    if isinstance(value, dict):
        return {key: _encodable(item) for key, item in value.items()}
    return value


def _without_open_blocks(html: str) -> str:
    """``html`` with script and style tags that are never closed marked as plain tags.

    The pattern that removes script and style blocks would search the rest of
    the text from each of them.  As tags they are removed all the same.
    """
    end = html.rfind(">")
    for kind, closing in _BLOCK_ENDS.items():
        last = max((found.start() for found in closing.finditer(html)), default=0)
        start = html.rfind(">", 0, last) + 1
        html = html[:start] + re.sub(f"<(?={kind})", f"<{OPEN_BLOCK_MARK}", html[start:end], flags=re.IGNORECASE) + html[end:] if end > start else html
        end = html.rfind(">")
    return html


def _header(msg, name: str, default):
    """First header ``name`` as the default policy renders it.

    Messages are parsed with the lightweight compat32 policy, which stores
    header values unmodified; rendering the one value asked for through the
    default policy gives the same string the default policy's ``get`` returns,
    without building header objects for every header of every part.
    """
    wanted = name.lower()
    for key, raw in msg.raw_items():
        if key.lower() == wanted:
            try:
                return str(_header_class(key)(key, "".join(_LINE_BREAKS.split(raw))))
            except Exception:
                msg.unreadable = True
                return str(raw)
    return default


def _header_class(name: str):
    """The default policy's header class for ``name`` (built once per name, not per header)."""
    cls = _HEADER_CLASSES.get(name)
    if cls is None:
        cls = _HEADER_CLASSES[name] = _RENDER.header_factory[name]
    return cls


def _payload(part) -> bytes | None:
    try:
        return part.get_payload(decode=True)
    except Exception:
        return None


def _is_text(payload: bytes | None) -> bool:
    try:
        (payload or b"").decode()
    except UnicodeDecodeError:
        return False
    return True


def _choose_body(msg) -> tuple[str, bool, bool]:
    """The body part's text, whether it is HTML to strip, and whether it is valid UTF-8."""
    if not msg.is_multipart():
        payload = _payload(msg)
        return _decode(payload), False, _is_text(payload)
    for part in msg.walk():
        content_type = part.get_content_type()
        if content_type in ("text/plain", "text/html"):
            payload = _payload(part)
            if payload:
                text = _decode(payload)
                is_html = content_type == "text/html"
                return _without_open_blocks(text) if is_html else text, is_html, _is_text(payload)
    return "", False, True


def _attachments(msg) -> list[dict]:
    found = []
    if not msg.is_multipart():
        return found
    for part in msg.walk():
        disposition = _header(part, "Content-Disposition", "")
        if "attachment" not in disposition:
            continue
        try:
            part.policy = _RENDER
            filename = part.get_filename()
        except Exception:
            filename = None
        if filename:
            found.append({"filename": str(filename), "mime_type": part.get_content_type()})
    return found


def _html_parts(msg) -> list[str]:
    return [_without_open_blocks(_decode(_payload(p))) for p in msg.walk() if p.get_content_type() == "text/html"]


def _blank(with_html: bool, error: str | None = None) -> dict:
    row = {
        "sender": "",
        "reply_to": None,
        "return_path": None,
        "subject": None,
        "date": None,
        "body_part": "",
        "body_is_html": False,
        "attachments": [],
        "parse_error": error,
    }
    if with_html:
        row["html_parts"] = []
    return row


def _headers(msg) -> dict:
    row = {field: _header(msg, name, None) for field, name in _HEADER_NAMES.items()}
    return row | {"sender": row["sender"] or ""}


def parse_message(raw: bytes | None, with_html: bool = False, headerless_text: bool = False) -> dict:
    """Parse one message's bytes into the flat fields described above."""
    if not raw or not raw.strip():
        return _blank(with_html, "empty")
    headed = _STARTS_WITH_HEADER.match(raw)
    try:
        msg = message_from_bytes(raw, policy=email_policy.compat32)
        if not headerless_text and not msg.keys() and msg.get_unixfrom() is None:
            return _blank(with_html, "no_header")
        row = _headers(msg)
        row["body_part"], row["body_is_html"], valid = _choose_body(msg)
        row["attachments"] = _attachments(msg)
        unreadable = getattr(msg, "unreadable", False)
        row["parse_error"] = "no_header" if not headed else "error" if unreadable else None if valid else "bad_text"
        if with_html:
            row["html_parts"] = _html_parts(msg)
        return _encodable(row)
    except Exception:
        # Parts nested too deeply, for one; the headers alone can be read all the same.
        headers = _headers(BytesHeaderParser(policy=email_policy.compat32).parsebytes(raw))
        return _encodable(_blank(with_html, "error" if headed else "no_header") | headers)


def parsed_fields(with_html: bool = False) -> list[T.StructField]:
    fields = [
        T.StructField("sender", T.StringType(), False),
        T.StructField("reply_to", T.StringType()),
        T.StructField("return_path", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("body_part", T.StringType(), False),
        T.StructField("body_is_html", T.BooleanType(), False),
        T.StructField("attachments", ATTACHMENT_TYPE, False),
    ]
    if with_html:
        fields.append(T.StructField("html_parts", T.ArrayType(T.StringType(), False), False))
    fields.append(T.StructField("parse_error", T.StringType()))
    return fields


def _arrow_type(field: T.StructField) -> pa.DataType:
    if isinstance(field.dataType, T.StringType):
        return pa.string()
    if isinstance(field.dataType, T.BooleanType):
        return pa.bool_()
    if field.name == "attachments":
        return _ARROW_ATTACHMENTS
    return pa.list_(pa.string())


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over as many partitions as the session setting PARSE_PARTITIONS names.

    Mail is parsed where the scan puts it, without a shuffle, unless the
    setting is there.  Set it for tables stored as a few large row groups,
    which a few tasks would parse otherwise.  Streams are left as they are.
    """
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df if df.isStreaming or not partitions else df.repartition(int(partitions))


def _small_parts(batch: pa.RecordBatch, raw_col: str) -> Iterator[pa.RecordBatch]:
    """``batch`` in consecutive parts of about BYTES_AT_ONCE; a larger message is a part of its own."""
    start, size = 0, 0
    for row, length in enumerate(pc.binary_length(batch.column(raw_col)).to_pylist()):
        length = (length or 0) + ROW_BYTES
        if size and size + length > BYTES_AT_ONCE:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length
    yield batch.slice(start)


def parse_mail(
    df: DataFrame, raw_col: str = "raw", with_html: bool = False, headerless_text: bool = False
) -> DataFrame:
    """Add the parsed message fields to ``df``, dropping ``raw_col``.

    All other columns pass through unchanged.  Rows stay in their partitions,
    so the stage is narrow.  Filter and project ``df`` before calling this:
    Catalyst cannot push a predicate through the Python stage.

    A parsed message takes several times its bytes, so a task parses and hands on
    a few at a time, and the session's Arrow batches are lowered to BATCH_ROWS:
    its memory depends on the largest message, not on the table.
    """
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        conf.set(BATCH_SETTING, str(BATCH_ROWS))
    keep = [f for f in df.schema.fields if f.name != raw_col]
    new_fields = parsed_fields(with_html)
    out_schema = T.StructType(keep + new_fields)
    keep_names = [f.name for f in keep]
    arrow_types = [(f.name, _arrow_type(f)) for f in new_fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous, parsed = None, None
        for batch in (part for whole in batches for part in _small_parts(whole, raw_col)):
            raws = batch.column(batch.schema.get_field_index(raw_col)).to_pylist()
            rows = []
            for raw in raws:
                # Exact repeats usually sit next to each other; parse them once.
                if parsed is None or raw != previous:
                    parsed = parse_message(raw, with_html, headerless_text)
                    previous = raw
                rows.append(parsed)
            arrays = [batch.column(batch.schema.get_field_index(n)) for n in keep_names]
            names = list(keep_names)
            for name, arrow_type in arrow_types:
                arrays.append(pa.array([r[name] for r in rows], type=arrow_type))
                names.append(name)
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return df.mapInArrow(run, out_schema)
