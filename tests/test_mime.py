"""Parsing raw mail into message fields."""

from __future__ import annotations

import random
import re

from baitscan.operators.scan import with_body_and_links
from baitscan.sources.mime import parse_mail, parse_message

from . import mailkit


def _parse_rows(spark, raws):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(raws)], "id int, raw binary")
    out = with_body_and_links(parse_mail(df, "raw")).orderBy("id").collect()
    return out


def test_headers_decoded_and_defaults(spark):
    raw = mailkit.plain(
        "hi",
        subject="=?utf-8?q?Caf=C3=A9_news?=",
        extra="Reply-To:\nDate: Thu, 01 Jan 2026 18:16:00 -0100\nSubject: second subject",
    )
    row = _parse_rows(spark, [raw])[0]
    assert row.sender == "Ann <ann@example.com>"
    assert row.subject == "Café news"  # the first Subject wins
    assert row.reply_to == ""  # present but empty
    assert row.return_path is None
    assert row.date == "Thu, 01 Jan 2026 18:16:00 -0100"


def test_folded_header_and_unparseable_date(spark):
    raw = b"From: a@example.com\nSubject: one\n two\nDate: sometime soon\n\nbody\n"
    row = _parse_rows(spark, [raw])[0]
    assert row.subject == "one two"
    assert row.date == "sometime soon"


def test_html_first_part_wins_and_is_stripped(spark):
    html = "<html><style>p{}</style><SCRIPT>x()</SCRIPT><p>Hi<BR/>there &amp; <a href='https://h.example.com/x'>go</a></p></html>"
    raw = mailkit.multipart([("text/html", html, {}), ("text/plain", "plain https://p.example.com/y", {})])
    row = _parse_rows(spark, [raw])[0]
    assert row.body_text == "Hi\nthere &amp; go"
    assert row.links == []  # the href target is lost with the tags


def test_malformed_html_is_stripped_in_three_steps(spark):
    # Made-up fragments, joined at random.
    parts = ["<script", "<style", "<STYLE>", ">", "</script>", "</style>", "</Script>", "<br", "<br>", "/>", "<", "</", "x", " ", "\n", "é"]
    rng = random.Random(11)
    pages = ["a" + "".join(rng.choices(parts, k=rng.randint(1, 14))) + "z" for _ in range(4000)]

    def stripped(html: str) -> str:
        html = re.sub(r"<(script|style)[^>]*>.*?</\1>", "", html, flags=re.I | re.S)
        return re.sub(r"<[^>]+>", "", re.sub(r"<br\s*/?>", "\n", html, flags=re.I))

    raws = [mailkit.multipart([("text/html", mailkit.b64(page.encode()), {"Content-Transfer-Encoding": "base64"})]) for page in pages]
    assert [row.body_text for row in _parse_rows(spark, raws)] == [stripped(page) for page in pages]


def test_empty_plain_part_is_skipped(spark):
    raw = mailkit.multipart([("text/plain", "", {}), ("text/plain", "second https://x.example.org/a).", {})])
    row = _parse_rows(spark, [raw])[0]
    assert row.body_text.startswith("second")
    assert row.links == ["https://x.example.org/a)."]


def test_single_part_html_is_not_stripped(spark):
    raw = b"From: a@example.com\nContent-Type: text/html\n\n<p>Click <b>here</b></p>\n"
    row = _parse_rows(spark, [raw])[0]
    assert row.body_text == "<p>Click <b>here</b></p>\n"


def test_links_scheme_is_case_sensitive(spark):
    raw = mailkit.plain("see HTTPS://UP.example.com and http://a.example.com/p?q=1 twice http://a.example.com/p?q=1")
    row = _parse_rows(spark, [raw])[0]
    assert row.links == ["http://a.example.com/p?q=1", "http://a.example.com/p?q=1"]


def test_base64_and_invalid_utf8(spark):
    body = "olá ".encode() + b"\xff\xfe" + b" fim"
    raw = mailkit.multipart([("text/plain; charset=latin-1", mailkit.b64(body), {"Content-Transfer-Encoding": "base64"})])
    row = _parse_rows(spark, [raw])[0]
    assert row.body_text == "olá  fim"


def test_attachments_need_lowercase_disposition_and_a_name(spark):
    parts = [
        ("text/plain", "body", {}),
        ("application/pdf", mailkit.b64(b"%PDF"), {"Content-Disposition": 'attachment; filename="a.pdf"',
                                                   "Content-Transfer-Encoding": "base64"}),
        ("image/png", mailkit.b64(b"png"), {"Content-Disposition": "attachment", "Content-Transfer-Encoding": "base64"}),
        ("text/csv", "a,b", {"Content-Disposition": 'Attachment; filename="upper.csv"'}),
        ("image/jpeg", mailkit.b64(b"jpg"), {"Content-Disposition": 'inline; filename="in.jpg"',
                                             "Content-Transfer-Encoding": "base64"}),
        ("application/octet-stream", mailkit.b64(b"x"), {"Content-Disposition": "attachment; filename*=utf-8''Rechnung_M%C3%A4rz.pdf",
                                                         "Content-Transfer-Encoding": "base64"}),
    ]
    row = _parse_rows(spark, [mailkit.multipart(parts)])[0]
    assert [(a.filename, a.mime_type) for a in row.attachments] == [
        ("a.pdf", "application/pdf"),
        ("Rechnung_März.pdf", "application/octet-stream"),
    ]


def test_not_mail_gives_blank_rows(spark):
    rows = _parse_rows(spark, [b"", b"\x19\xad\xb9\xbc\x82l\n\xd7\xe4@R", b"Subject: header only\n", None])
    for r in rows[:2] + rows[3:]:
        assert (r.sender, r.subject, r.body_text, r.links, r.attachments) == ("", None, "", [], [])
    assert rows[2].subject == "header only" and rows[2].sender == "" and rows[2].body_text == ""


def test_repeated_raw_reuses_parse_but_keeps_rows(spark):
    raw = mailkit.plain("same")
    rows = _parse_rows(spark, [raw, raw, mailkit.plain("other")])
    assert [r.body_text for r in rows] == ["same", "same", "other"]


def test_parse_message_reports_blank_for_none():
    assert parse_message(None)["sender"] == ""
