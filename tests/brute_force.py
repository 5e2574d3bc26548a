"""Naive Python reference implementations for logic that cannot be expressed in SQL."""

import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from pollbook.operators.counters import COUNTERS, MARKER_COLUMN


class _TreeParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.path = [Element("document")]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], "#text").text = data


def parse_raw_entries(html: str | None) -> list[tuple]:
    """Extract each entry's raw fields from a full element tree built with the standard library's HTML parser."""

    def find_all(root, tag, *classes):
        return [
            element
            for element in root.iter(tag)
            if set(classes) <= set(element.get("class", "").split())
        ]

    def get_text(elements, index=0):
        return "".join(elements[index].itertext()) if index < len(elements) else None

    entries = []
    for entry in find_all(_TreeParser(html or "").path[0], "article", "Box-row"):
        links = [
            link for heading in find_all(entry, "h2")[:1] for link in heading.iter("a")
        ]
        languages = [
            span
            for span in entry.iter("span")
            if span.get("itemprop") == "programmingLanguage"
        ]
        counts = find_all(entry, "a", "Link", "Link--muted")
        stars_today = find_all(entry, "span", "float-sm-right")
        href = links[0].get("href", "") if links else None
        entries.append(
            (
                href,
                get_text(languages),
                get_text(counts),
                get_text(counts, 1),
                get_text(stars_today),
            )
        )
    return entries


def sightings(pages: Iterable[dict]) -> list[dict]:
    """Return the entries of all valid pages as rows of the observations table."""

    def parse_int(text):
        return int(text.replace(",", ""))

    observations = []
    for page in {page["capture_id"]: page for page in pages}.values():
        try:
            observations += [
                {
                    **page,
                    "sort_index": rank,
                    "repository_name": re.fullmatch("/*([^/].*)", href)[1],
                    "repo_language": (language or "").strip(),
                    "repo_star": parse_int(stars),
                    "repo_fork": parse_int(forks),
                    "repo_star_today": parse_int(
                        [*re.findall("[0-9,]+", stars_today or ""), "0"][0]
                    ),
                }
                for rank, (href, language, stars, forks, stars_today) in enumerate(
                    parse_raw_entries(page["body"]), start=1
                )
            ]
        except (AttributeError, TypeError, ValueError):
            continue
    return observations


def compute_increments_sequentially(
    readings: Iterable[dict], ledger: Iterable[dict] = ()
) -> list[dict]:
    """Compute increments in input order, subtracting the sum of the game's prior ledger rows from each reading."""
    rows_by_game, increments = defaultdict(list), []
    for row in ledger:
        rows_by_game[row["owner_id"], row["appid"]].append(row)
    for reading in readings:
        prior_rows = rows_by_game[reading["owner_id"], reading["appid"]]
        markers = [
            row[MARKER_COLUMN] for row in prior_rows if row[MARKER_COLUMN] is not None
        ]
        if reading["appid"] is None or (
            markers and reading[MARKER_COLUMN] in (None, max(markers))
        ):
            continue
        increment = dict(reading)
        for increment_col, counter_col in COUNTERS.items():
            value = reading.get(counter_col)
            increment[increment_col] = (
                None
                if value is None
                else value - sum(row[increment_col] or 0 for row in prior_rows)
            )
        prior_rows.append(increment)
        increments.append(increment)
    return increments
