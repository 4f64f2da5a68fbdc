"""An incremental UTF-8 decoder whose state is the pending bytes of an incomplete character."""

from __future__ import annotations

REPLACEMENT_BYTES = "�".encode()

# Valid continuation byte ranges for each lead byte (The Unicode Standard, table 3-7). The narrower
# ranges rule out overlong encodings, surrogates and code points beyond U+10FFFF.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_CONTINUATION_RANGES = {
    **dict.fromkeys(range(0x00, 0x80), ()),
    **dict.fromkeys(range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    0xE0: (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    **dict.fromkeys(range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    0xED: (range(0x80, 0xA0), _CONTINUATION_BYTES),
    **dict.fromkeys(range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    0xF0: (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    **dict.fromkeys(
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    0xF4: (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}


def advance(pending: bytes, data: bytes) -> tuple[bytes, bytes]:
    """Consume ``data`` after ``pending``; return the completed characters and new pending bytes.

    Each truncated sequence and each invalid lead byte produces one ``REPLACEMENT_BYTES``.
    """
    output = b""
    for byte in data:
        if pending and byte not in _CONTINUATION_RANGES[pending[0]][len(pending) - 1]:
            output, pending = output + REPLACEMENT_BYTES, b""
        pending += bytes([byte])
        if pending[0] not in _CONTINUATION_RANGES:
            output, pending = output + REPLACEMENT_BYTES, b""
        elif len(pending) > len(_CONTINUATION_RANGES[pending[0]]):
            output, pending = output + pending, b""
    return output, pending
