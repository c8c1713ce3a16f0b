"""Incremental line splitting of byte chunks, for code that manages a connection or its state."""

from __future__ import annotations

from feedwright.session import register_modules_by_value

register_modules_by_value(__name__)


def split_chunk_into_lines(
    chunk: bytes, after_cr: bool
) -> tuple[list[bytes], bytes, bool]:
    """Split ``chunk`` into terminated lines, the trailing bytes, and the ``after_cr`` flag for the next chunk.

    The first line may continue one from an earlier chunk. LF, CR and CRLF are all line terminators.
    A CR ends the line immediately, and an LF that follows it in the next chunk is skipped.
    """
    data = chunk.removeprefix(b"\n") if after_cr else chunk
    *lines, remainder = data.replace(b"\r\n", b"\n").replace(b"\r", b"\n").split(b"\n")
    return lines, remainder, chunk.endswith(b"\r") if chunk else after_cr
