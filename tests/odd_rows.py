"""Synthetic rows sampled from small value domains, so ties, nulls, duplicates and boundary values are common."""

import random
from datetime import timedelta
from itertools import product

from tests import building
from tests.building import NOW, NOW_EPOCH, at, date_at

ONE_MICROSECOND = timedelta(microseconds=1)
IDLE_CUTOFF = NOW - timedelta(days=4)

TIMES = [
    at(3),
    at(4) - ONE_MICROSECOND,
    at(4),
    at(4) + timedelta(minutes=10),
    at(10, 6),
    at(11, 1),
    NOW,
]
STOP_TIMES = [
    at(-40),
    at(0),
    at(0) - ONE_MICROSECOND,
    IDLE_CUTOFF - ONE_MICROSECOND,
    IDLE_CUTOFF,
    NOW,
]
NAMES = [
    "odd/a",
    "ODD/A",
    "odd/a ",
    "odd/É",
    "odd/é",
    "odd/e",
    "odd/🧭",
    "odd/\uffee",
    "odd/%s",
    "odd/b",
    "odd/c",
]
TEXTS = [None, "", " ", "Text", "text", "null", "a|b\n", "🎲" * 255, "🎲" * 256]
APPIDS = [None, "", "9", "10", "09", "<null>", "A", "a"]
NUMBERS = [None, -7, 0, 0, 1, 10, 10, 11, 2**31 - 1, 2**31, 2**40]
MARKERS = [None, 0, 5, 6, NOW_EPOCH, NOW_EPOCH + 1]
STATUSES = [*["shutdown"] * 12, "Shutdown", "running", None]
LIST_KEYS = [("odd", "any"), ("odd", "Any"), ("", "c/c++")]
OWNER_IDS = range(-6, 0)


class _RandomSampler(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self._ids = iter(self.sample(range(-100_000, 0), 5000))

    def id(self) -> int:
        return next(self._ids)

    def some(self, *domains, share: float = 0.6) -> list[tuple]:
        return [values for values in product(*domains) if self.random() < share]

    def values(self, domain: list, *columns: str) -> dict:
        return {column: self.choice(domain) for column in columns}

    def delivered(self, rows: list[dict]) -> list[dict]:
        delays = [
            timedelta(0),
            timedelta(hours=1),
            timedelta(hours=1) + ONE_MICROSECOND,
            timedelta(days=9),
        ]
        landed_rows = [
            row | {"landed_at": row["captured_at"] + self.choice(delays)}
            for row in rows
        ]
        return [row for row in landed_rows for _ in range(self.choice([1, 1, 3]))]

    def answered(self, captures: list[dict]) -> list[dict]:
        fault_overrides = [
            *[{}] * 20,
            {"body": None},
            {"body": ""},
            {"body": "[]"},
            {"body": '{"message": null}'},
        ]
        fault_overrides += [
            {"http_status": status} for status in (None, 399, 400, 404, 410, 429)
        ]
        return self.delivered(
            [capture | self.choice(fault_overrides) for capture in captures]
        )


def _generate_repository_tables(sampler: _RandomSampler) -> dict[str, list[dict]]:
    choice, counts = sampler.choice, NUMBERS[1:]
    pages = [(sampler.id(), *values) for values in sampler.some(LIST_KEYS, TIMES * 2)]
    return {
        "rankings": [
            building.make_ranking(
                day, rank, choice(NAMES), choice(counts), language, spoken_language
            )
            | sampler.values(counts, "repo_star_today")
            for (spoken_language, language), day in sampler.some(
                LIST_KEYS, range(-5, 16)
            )
            for rank in range(1, choice([2, 4, 9]))
        ],
        "observations": [
            {
                "capture_id": capture_id,
                "spoken_language": spoken_language,
                "list_language": language,
                "captured_at": captured_at,
            }
            | {
                "sort_index": rank,
                "repository_name": choice(NAMES),
                "repo_language": choice(TEXTS[1:]),
            }
            | sampler.values(counts, "repo_star", "repo_fork", "repo_star_today")
            for capture_id, (spoken_language, language), captured_at in pages
            for rank in range(1, choice([2, 5]))
        ],
        "entities": [
            building.make_entity(
                name,
                top_in_trending=choice([1, 3]),
                in_trending_time=choice([0, 1, 50]),
            )
            | sampler.values(
                [date_at(0), date_at(4), date_at(14), date_at(14), date_at(15)],
                "first_in_trending",
                "last_in_trending",
            )
            | sampler.values(
                [None, 0, NOW_EPOCH], "last_flush_time", "delete_time", "star_num"
            )
            | sampler.values(TEXTS[:4], "ai_summary", "readme", "about", "license")
            for name in NAMES[1:4] + NAMES[5:-1]
        ],
        "listing_captures": sampler.answered(
            [
                building.page(capture_id, captured_at)
                for capture_id, _, captured_at in pages
            ]
        ),
        "repo_captures": sampler.answered(
            [
                capture
                for name, captured_at in sampler.some(NAMES, TIMES * 2, share=0.4)
                for capture in (
                    building.detail(
                        sampler.id(),
                        name,
                        captured_at,
                        homepage=choice(TEXTS[:2]),
                        forks_count=choice(NUMBERS),
                    ),
                    building.readme(
                        sampler.id(), name, choice(TEXTS[1:]), choice(TIMES)
                    ),
                    building.completion(sampler.id(), name, choice(TEXTS)),
                )
            ]
        ),
        "list_filters": [
            {"filter_kind": kind, "filter_code": code, "filter_order": choice([-1, 1])}
            for kind, code in product(
                ["spoken", "programming", "other"], ["Any", "🧭", "\uffee", ""]
            )
        ],
    }


def _generate_usage_tables(sampler: _RandomSampler) -> dict[str, list[dict]]:
    choice = sampler.choice
    ledger_times = [
        at(day) - offset
        for day in (-40, -28, -1, 0, 1, 2, 3, 4, 11)
        for offset in (ONE_MICROSECOND, timedelta(0))
    ]

    def random_games() -> list[dict]:
        names = sampler.choices(TEXTS, k=choice([0, 1, 3]))
        return [
            building.game(
                choice([None, 9, 10]), choice(NUMBERS), choice(MARKERS), name=name
            )
            for name in names
        ]

    return {
        "usage_snapshots": [
            building.make_reading(
                owner_id,
                choice(APPIDS),
                captured_at,
                choice(NUMBERS),
                choice(MARKERS),
                pos=pos,
            )
            | sampler.values(TEXTS, "game_name", "img_icon_url")
            | sampler.values(NUMBERS, "playtime_mac_forever", "playtime_linux_forever")
            for owner_id, captured_at in sampler.some(OWNER_IDS[1:], TIMES)
            for pos in range(choice([1, 9, 9]))
        ],
        "usage_ledger": [
            {
                "ledger_id": sampler.id(),
                "owner_id": owner_id,
                "appid": appid,
                "create_time": timestamp,
                "update_time": timestamp,
            }
            | {"game_name": choice(TEXTS[:5]), "rtime_last_played": choice(MARKERS)}
            | sampler.values(NUMBERS, "playtime", "playtime_mac", "playtime_linux")
            for owner_id, appid in sampler.some(OWNER_IDS[:-1], APPIDS)
            for timestamp in sampler.choices(ledger_times, k=choice([1, 2, 12]))
        ],
        "library_captures": sampler.answered(
            [
                building.make_library_capture(sampler.id(), *poll, *random_games())
                for poll in sampler.some(OWNER_IDS, TIMES * 2, share=0.3)
            ]
        ),
    }


def _generate_fleet_tables(sampler: _RandomSampler) -> dict[str, list[dict]]:
    choice = sampler.choice
    account_ids = range(-20, 0)

    def random_instances() -> list[dict]:
        names = sampler.choices("xy", k=choice([0, 2, 3]))
        return [
            building.make_instance(
                name, choice(STOP_TIMES), choice(STATUSES), sampler.random() < 0.8
            )
            for name in names
        ]

    polls = sampler.some(account_ids, TIMES * 2, share=0.2)
    return {
        "instance_states": [
            {
                "account_id": account_id,
                "captured_at": captured_at,
                "pos": pos,
                "instance_uuid": choice([None, "", "x", "X"]),
            }
            | {
                "instance_status": choice(STATUSES),
                "stopped_valid": choice([True, True, False, None]),
            }
            | sampler.values([None, *STOP_TIMES], "stopped_time")
            for account_id, captured_at in sampler.some(account_ids, TIMES)
            for pos in range(choice([1, 4]))
        ],
        "fleet_captures": sampler.answered(
            [
                building.make_fleet_capture(
                    sampler.id(), account_id, captured_at, *random_instances()
                )
                for account_id, captured_at in polls
            ]
            + [
                building.power_on(
                    sampler.id(), account_id, choice(["x", "y", None]), captured_at
                )
                for account_id, captured_at in polls * 2
            ]
        ),
    }


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, using IDs and names that do not occur in the sample data."""
    sampler = _RandomSampler(seed)
    tables = (
        _generate_repository_tables(sampler)
        | _generate_usage_tables(sampler)
        | _generate_fleet_tables(sampler)
    )
    feed_tables = ("observations", "usage_snapshots", "instance_states")
    return tables | {name: sampler.delivered(tables[name]) for name in feed_tables}
