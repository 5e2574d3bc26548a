"""Extract the raw fields of each entry from HTML ranking pages.

This is the only page parsing step that requires Python: matching end tags needs a stack of open elements, and
Spark's XML functions do not accept HTML. Cleaning and validation run in the JVM.
"""

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import lru_cache
from typing import NamedTuple

# CSS classes and attribute values that identify an entry and its fields.
ENTRY_CLASS = "Box-row"
COUNT_CLASSES = frozenset({"Link", "Link--muted"})
GAIN_CLASS = "float-sm-right"
LANGUAGE_PROPERTY = "programmingLanguage"

ENTRY_FIELDS = ("href", "language", "stars", "forks", "gain")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_MARKUP_PATTERN = re.compile(
    r"""(<(?:
        script(?=[\s/>]) .*? (?:</script(?=[\s/>])[^>]*>|\Z)
      | style(?=[\s/>]) .*? (?:</style(?=[\s/>])[^>]*>|\Z)
      | /?[a-z][^\s/>]*+ (?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+ >?
      | !-- .*? (?:-->|\Z)
      | [!?][^>]*>?
    ))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG_PATTERN = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)(.*)>\Z", re.ASCII | re.DOTALL)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_DECIMAL_CHARREF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


def _unescape(text: str) -> str:
    """Unescape HTML, truncating decimal character references to eight digits.

    Python raises on references with thousands of digits. Eight digits already exceed the Unicode range and
    decode to U+FFFD.
    """
    return html.unescape(
        _DECIMAL_CHARREF_PATTERN.sub(r"&#\1", text) if "&#" in text else text
    )


class _Tag(NamedTuple):
    name: str = ""
    opens: bool = False
    closes: bool = False
    roles: tuple[str, ...] = ()
    href: str = ""


def _parse_tag(markup: str) -> _Tag:
    match = _TAG_PATTERN.match(markup)
    if (
        not match
        or (name := match[2].lower()) in _VOID_TAGS
        or name in ("script", "style")
    ):
        return _Tag()
    if match[1]:
        return _Tag(name, closes=True)
    raw_attrs = _ATTRIBUTE_PATTERN.findall(match[3])
    attributes = {
        key.lower(): _unescape(double or single or unquoted)
        for key, double, single, unquoted in raw_attrs
    }
    classes = attributes.get("class", "").split()
    roles = {
        "entry": name == "article" and ENTRY_CLASS in classes,
        "heading": name == "h2",
        "link": name == "a",
        "count": name == "a" and COUNT_CLASSES.issubset(classes),
        "language": name == "span" and attributes.get("itemprop") == LANGUAGE_PROPERTY,
        "gain": name == "span" and GAIN_CLASS in classes,
    }
    # A trailing slash makes the tag self-closing, unless it is part of an unquoted attribute value.
    self_closing = match[3].endswith("/") and not (
        raw_attrs and raw_attrs[-1][3] and match[3].endswith(raw_attrs[-1][3])
    )
    return _Tag(
        name,
        True,
        self_closing,
        tuple(filter(roles.get, roles)),
        attributes.get("href", ""),
    )


class _ParsedPage:
    """A page tokenized into alternating text and markup. Elements are identified by their start tag index.

    An end tag closes the nearest open element with the same name, along with its open descendants. Unmatched
    end tags are ignored, and unclosed elements extend to the end of the page.
    """

    def __init__(self, page: str, parse_tag: Callable[[str], _Tag]):
        self._parts = _MARKUP_PATTERN.split(page)
        self._tags = list(map(parse_tag, self._parts[1::2]))
        self._elements = elements_by_role = defaultdict(list)
        self._ends = end_indices = [len(self._tags)] * len(self._tags)
        stack, open_count = [], defaultdict(int)
        for index, (name, opens, closes, roles, _) in enumerate(self._tags):
            if opens:
                stack.append((name, index))
                open_count[name] += 1
                for role in roles:
                    elements_by_role[role].append(index)
            if closes and open_count[name]:
                closed_name = None
                while closed_name != name:
                    closed_name, start_index = stack.pop()
                    open_count[closed_name] -= 1
                    end_indices[start_index] = index

    def _find(self, role: str, ancestor: int | None, skip: int = 0) -> int | None:
        if ancestor is None:
            return None
        candidates = self._elements[role]
        pos = bisect_right(candidates, ancestor) + skip
        return (
            candidates[pos]
            if pos < len(candidates) and candidates[pos] < self._ends[ancestor]
            else None
        )

    def _text(self, role: str, ancestor: int, skip: int = 0) -> str | None:
        element = self._find(role, ancestor, skip)
        if element is None:
            return None
        return "".join(
            map(
                _unescape,
                self._parts[2 * element + 2 : 2 * self._ends[element] + 1 : 2],
            )
        )

    def _fields(self, entry: int) -> tuple[str | None, ...]:
        link = self._find("link", self._find("heading", entry))
        return (
            None if link is None else self._tags[link].href,
            self._text("language", entry),
            self._text("count", entry),
            self._text("count", entry, skip=1),
            self._text("gain", entry),
        )

    def entries(self) -> list[tuple[str | None, ...]]:
        return [self._fields(entry) for entry in self._elements["entry"]]


def extract_page_entries(
    pages: Iterable[str | None],
) -> list[list[tuple[str | None, ...]]]:
    """Return each page's entries in document order, as ``ENTRY_FIELDS`` tuples of raw text or ``None``."""
    cached_parse_tag = lru_cache(maxsize=1 << 16)(_parse_tag)
    return [_ParsedPage(page or "", cached_parse_tag).entries() for page in pages]
