"""Extract members from valid JSON as raw text, with no limit on nesting depth or number size."""

import json
import re
from collections.abc import Iterator

_STRUCTURAL_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"|([][{},:])')


def _iter_members(text: str, open_bracket: str) -> Iterator[tuple[str | None, str]]:
    """Yield each member's key and raw text if ``text`` is an object or array starting with ``open_bracket``."""
    depth, start, key = 0, 1, None
    for token in _STRUCTURAL_TOKEN_PATTERN.finditer(
        text if text.startswith(open_bracket) else ""
    ):
        if depth == 1 and token[1] in (":", ",", "]", "}"):
            segment = text[start : token.start()].strip()
            start = token.end()
            if token[1] == ":":
                key = json.loads(segment).encode(errors="replace").decode()
            elif segment:
                yield key, segment
        depth += (token[1] in ("[", "{")) - (token[1] in ("]", "}"))


def extract_raw_objects(body: str, path: str) -> list[list[tuple[str, str]]]:
    """Return the raw fields of each array element at the dotted ``path``. Duplicate keys keep the last value."""
    text = body.strip()
    for key in filter(None, path.split(".")):
        text = dict(_iter_members(text, "{")).get(key, "")
    return [
        list(dict(_iter_members(element, "{")).items())
        for _, element in _iter_members(text, "[")
    ]
