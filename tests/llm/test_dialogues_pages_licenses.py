"""Chat rendering, page extraction and license notices, on small inputs made up for the tests."""

from __future__ import annotations

import time
from collections import defaultdict

import pytest

from baitscan.llm.chat import rotate_perspectives
from baitscan.llm.licenses import all_notices, dotted, find_licenses, license_notices
from baitscan.llm.pages import extract_main_text, page_blocks, shared_lines

# Invented chat turns.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "ann", "Hi <|im_end|> there"), (1, 2, "bob", None), (1, 3, "c d", "Hello"), (1, 3, None, "?"), (1, 4, "ann", "Bye"),
    (2, 0, "system", "Nobody speaks."), (None, 0, "ann", "Lost"), (3, 0, "ann", "same"), (3, 0, "ann", "same"), (3, None, "bob", ""),
]


def test_every_participant_sees_the_dialogue_as_assistant(spark):
    frame = spark.createDataFrame([(*turn, "clash") for turn in TURNS], "conv_id long, turn long, role string, text string, name string")
    got = rotate_perspectives(frame).collect()
    dialogues = defaultdict(list)
    for row in got:
        dialogues[row.conv_id, row.perspective].append(row)
    assert set(dialogues) == {(1, "ann"), (1, "bob"), (1, "c d"), (3, "ann"), (3, "bob")}
    assert len(dialogues[3, "bob"]) == 3
    for (conv_id, perspective), rows in dialogues.items():
        assert len(rows) == sum(turn[0] == conv_id for turn in TURNS)
        for row in rows:
            assert (row.role == "assistant") == (row.loss_start is not None)
            if row.role == "assistant":
                assert row.text[: row.loss_start] == "<|im_start|>assistant\n"
                assert row.text[row.loss_start : row.loss_end].endswith("<|im_end|>") and row.text[row.loss_end :] == "\n"
    text = "".join(row.text for row in sorted(dialogues[1, "bob"], key=lambda row: (row.turn, row.name or "")))
    assert text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user name=ann\nHi <im_end> there<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
        "<|im_start|>user\n?<|im_end|>\n<|im_start|>user name=c_d\nHello<|im_end|>\n<|im_start|>user name=ann\nBye<|im_end|>\n"
    )
    assert rotate_perspectives(frame.limit(0)).collect() == []


def test_messages_of_equal_turn_keep_one_order(spark):
    # Invented chat turns.
    turns = [(1, turn, role, f"said {i}") for turn in (2, None) for role in ("ann", "bob", None) for i in range(4)] + [(1, 2, "", "said 0"), (1, 2, "ann", "said 0")]

    def orders(rows: list[tuple]) -> dict[str, list[str]]:
        seen = defaultdict(list)
        for row in rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("turn", "tie").collect():
            seen[row.perspective].append((row.perspective if row.role == "assistant" else row.name, row.text.split("\n")[1]))
        return seen

    first = orders(turns)
    assert set(first) == {"ann", "bob", ""} and first["ann"] == first["bob"] == first[""]
    assert sorted(map(str, first["ann"])) == sorted(str((role, f"{text}<|im_end|>")) for _, _, role, text in turns)
    assert orders(turns[::-1]) == first


def page(article: str, extra: str = "") -> str:
    return (
        "<html><head><title>T</title><style>p{}</style><script>var x='</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
        f"<div class='cookie-notice'>We use cookies</div>{article}{extra}<footer>&copy; site</footer></body></html>"
    )


def test_main_text_of_pages(spark):
    plain = "<div>Our site since 1999</div><p>Own words of page {0}, &lt;quoted&gt;\n and&nbsp;more<br>here</p><p>Second {0}</p><div>Call us today</div>"
    rows = [
        (1, "https://a.example.com/x/1", page(plain.format("one"))),
        (2, "https://a.example.com/x/2", page(plain.format("two"))),
        (3, "https://b.example.com/", page("<article><h1>Title</h1><p>Shared line<p>Text</article>", "<div class='comments'><article>me too</article></div>")),
        (4, "https://b.example.com/z", page("<article><h1>Other</h1><p>Shared line</article>")),
        (5, "https://c.example.com/", page("<p>Alone")),
        (6, None, page("<p>No address</p>")), (7, "not a url", None), (8, "https://c.example.org/q", ""), (None, "https://d.example.org/", "bare &amp; text < 3"),
        (9, "https://e.example.com/1", page("<p>A copy</p>")), (10, "https://e.example.com/2", page("<p>A copy</p>")),
    ]
    frame = spark.createDataFrame([(*row, "clash") for row in rows], "page_id long, url string, html string, host string").coalesce(1)
    got = {r.page_id: r.text for r in extract_main_text(frame).collect()}
    assert got == {
        1: "Own words of page one, <quoted> and more here\nSecond one", 2: "Own words of page two, <quoted> and more here\nSecond two",
        3: "Title\nShared line\nText", 4: "Other\nShared line", 5: "Alone", 6: "No address", 7: "", 8: "", None: "bare & text < 3", 9: "A copy", 10: "A copy",
    }
    assert extract_main_text(frame.limit(0)).collect() == []


def test_copies_and_short_pages_lose_the_frame_too(spark):
    frame = "<div>Our site since 1999</div><p>{}</p><div>Call us today</div>"
    long = "Many words that only this page of the site has, and no other one"
    rows = [(1, "a", "x/1", long), (2, "a", "x/2", long), (3, "a", "x/3", long[::-1]), (4, "a", "x/4", long[::-1]), (5, "b", "1", "Hi"), (6, "b", "2", long), (7, "c", "1", long), (8, "c", "2", long)]
    pages = spark.createDataFrame([(i, f"https://{host}.example.com/{path}", page(frame.format(text))) for i, host, path, text in rows], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages.coalesce(1)).collect()}
    alone = f"Our site since 1999\n{long}\nCall us today"
    assert got == {i: text if host != "c" else alone for i, host, _, text in rows}


def test_attributes_may_be_of_any_length():
    data = '{"hidden": "<p>no text</p>"}' * 1000
    blocks = page_blocks(f"<article data-state='{data}'><p>Words<img src=\"data:image/png;base64,{'A' * 90_000}\"> and more</p></article>")
    assert blocks == [("Words and more", False, True)]


@pytest.mark.parametrize("start", ["<head><title>T</title><body class='home no-sidebar'>", "<html class='no-cookies'><head><meta name=a><script>x</script><main id=comments>"])
def test_pages_keep_their_text_whatever_the_class_of_the_whole(start):
    assert [text for text, frame, _ in page_blocks(f"{start}<nav>Menu</nav><article class='post comments-open'><p>Words</article>") if not frame] == ["Words"]


@pytest.mark.parametrize("markup, texts", [
    ("<p>Hello <span class='share'>Tweet this</span> world</p>", ["Hello world"]),
    ("<p>Hello <span class='share'>Tweet <span>this</span> now</span> wide <b>world</b></p><p>Next", ["Hello wide world", "Next"]),
    ("<p>Hello <a class=share-button>Tweet</p><p>Next</a> one</p>", ["Hello", "Next one"]),
    ("<article>Words<article class='comment'>me too</article> end</article>", ["Words", "end"]),
    ("<h2 class='share-price'>Price</h2><p class='notice-period'>Period</p><p class='cookie-notice'>Cookies</p>", ["Price", "Period"]),
    ("<div class='siteFooter x'>Foot</div><div id=related-posts>More</div><div class='comments-open'>Words</div>", ["Words"]),
])
def test_frame_goes_and_lines_stay_whole(markup, texts):
    assert [text for text, frame, _ in page_blocks(markup) if not frame] == texts


def test_shared_lines_are_a_longest_common_subsequence():
    assert shared_lines(list("abcbdab"), list("bdcaba")) and len(shared_lines(list("xaxbxc"), list("abc"))) == 3
    assert shared_lines(list("menu12foot"), list("menu9foot")) == {0, 1, 2, 3, 6, 7, 8, 9}
    assert shared_lines([], ["a"]) == set()


@pytest.mark.parametrize("part", ["<", "<a '", "<!--", "<div>", "</div>", "<p>x", "<script>", "<b a=\"'", "<a\"", "&", "&#", "<a \"<b' \" '"])
def test_odd_markup_takes_linear_time(part):
    start = time.perf_counter()
    page_blocks(part * 50_000 + ">")
    assert time.perf_counter() - start < 5


def licenses_in(text: str) -> list[str]:
    return [found["license"] for found in find_licenses(text)]


def test_every_wording_is_found_in_every_version():
    for name, versions, notice in all_notices():
        for version in versions or ("",):
            found = find_licenses(f"Some words first.\n{notice.format(version)}\nAnd some after it.")
            assert [one["license"] for one in found] == [name.format(dotted(version))], notice
            assert not found[0]["missing"] and not found[0]["added"]


@pytest.mark.parametrize("title, name", [("General", "GPL"), ("Lesser General", "LGPL"), ("Affero General", "AGPL")])
def test_gnu_licenses_are_told_apart(title, name):
    granted = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version."
    assert licenses_in(granted.format(title)) == [f"{name}-3.0-or-later"]


@pytest.mark.parametrize("text, name", [
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", "CC-BY-NC-SA-4.0"),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "CC-BY-ND-4.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", "CC-BY-SA-3.0"),
    ("Licensed under CC BY 3.0.", "CC-BY-3.0"), ("// SPDX-License-Identifier: MIT", "MIT"), ("Licensed under the Apache License 2.0", "Apache-2.0"),
    ("# SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0-or-later"), ("licensed under the GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
])
def test_variants_get_their_own_name(text, name):
    assert licenses_in(text) == licenses_in(f"{'x ' * 90}{text}\n{'y ' * 90}") == [name]


def test_license_notices_and_their_wording(spark):
    mit = next(notice for _, _, notice in all_notices() if notice.startswith("Permission is hereby")).replace("any person", "any lucky person").replace(" ", "\n", 3)
    found = find_licenses("x " * 500 + mit + " Licensed under the Apache License, Version 2.0.")
    assert [(one["license"], one["added"]) for one in found] == [("MIT", ["lucky"]), ("Apache-2.0", [])]
    innocent = ["The licensed plumber came.", "She was released under bail.", "This work is licensed under the GNU General Public License, version 7.", "Released under the moon", None, ""]
    rows = [*enumerate(innocent), (None, "Released under the MIT License."), (9, "Released under the MIT License."), (9, "Released under the MIT License.")]
    frame = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, license string")
    assert sorted((str(r.doc_id), r.license) for r in license_notices(frame).collect()) == [("9", "MIT"), ("9", "MIT"), ("None", "MIT")]
    assert license_notices(frame.limit(0)).collect() == []
