"""Fallback decoder for email bodies that Spark built-ins cannot handle: multipart, or other charsets and encodings."""

from __future__ import annotations

import re
from email.message import Message
from email.parser import BytesHeaderParser


def read_body(content: bytes) -> tuple[bool, bytes | None]:
    """Return a multipart flag and the body as valid UTF-8: the single payload, or the first HTML part if multipart."""
    message = BytesHeaderParser().parsebytes(content)
    if message.get_content_maintype() != "multipart":
        return False, _decode_payload(message)

    # Traverse iteratively: the standard parser recurses, so a sender could overflow the stack with nested parts.
    stack = _split_parts(message)[::-1]
    while stack:
        part = BytesHeaderParser().parsebytes(stack.pop())
        if part.get_content_type() == "text/html":
            return True, _decode_payload(part)
        stack += _split_parts(part)[::-1]
    return True, None


def _split_parts(entity: Message) -> list[bytes]:
    """Return the direct child parts of a multipart entity or an attached message."""
    del entity["Content-Transfer-Encoding"]
    maintype = entity.get_content_maintype()
    boundary = entity.get_boundary()
    payload = entity.get_payload(decode=True)
    if maintype == "message":
        return [payload]
    if maintype != "multipart" or boundary is None:
        return []
    delimiter = rb"(?m)^--" + re.escape(boundary.encode(errors="replace"))
    body = re.split(delimiter + rb"--[ \t]*\r?$", payload, maxsplit=1)[0]
    _, *parts = re.split(delimiter + rb"[ \t]*\r?\n", body)
    return [part.removesuffix(b"\n").removesuffix(b"\r") for part in parts]


def _decode_payload(entity: Message) -> bytes:
    if encoding := entity["Content-Transfer-Encoding"]:
        entity.replace_header("Content-Transfer-Encoding", str(encoding).strip())
    payload = entity.get_payload(decode=True)
    try:
        return payload.decode(
            entity.get_content_charset("utf-8"), errors="replace"
        ).encode()
    except (LookupError, ValueError):
        return payload.decode("utf-8", errors="replace").encode()
