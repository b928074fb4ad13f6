"""Builders for small raw messages used by the tests.

Every message, address and link here is made up for the tests.
"""

from __future__ import annotations

import base64


def plain(body: str, subject: str | None = "Hello", sender: str | None = "Ann <ann@example.com>",
          extra: str = "", crlf: bool = False) -> bytes:
    lines = []
    if sender is not None:
        lines.append(f"From: {sender}")
    lines.append("To: bob@example.org")
    if subject is not None:
        lines.append(f"Subject: {subject}")
    if extra:
        lines.extend(extra.strip("\n").split("\n"))
    lines += ["Content-Type: text/plain; charset=utf-8", "", body]
    text = "\n".join(lines)
    return (text.replace("\n", "\r\n") if crlf else text).encode("utf-8")


def multipart(parts: list[tuple[str, str, dict]], subject: str = "Parts", boundary: str = "b0undary") -> bytes:
    """parts: (content_type, payload, headers) with payload already encoded as it should appear."""
    out = [
        "From: team@example.com",
        f"Subject: {subject}",
        "MIME-Version: 1.0",
        f'Content-Type: multipart/mixed; boundary="{boundary}"',
        "",
    ]
    for ctype, payload, headers in parts:
        out.append(f"--{boundary}")
        out.append(f"Content-Type: {ctype}")
        for k, v in headers.items():
            out.append(f"{k}: {v}")
        out.append("")
        out.append(payload)
    out.append(f"--{boundary}--")
    out.append("")
    return "\n".join(out).encode("utf-8")


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode("ascii")
