"""Small input tables in which nearly every row is an edge case.

All rows are synthetic, and the malformed JSON and CSV is intentional.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime, timedelta

from tests.support import link

MAX_BIGINT = 2**63 - 1
EDGE_CASE_TEXT = ' "Q", a\\b\r\nc\td\xa0é🛰 '

# DST starts on this date in the session time zone, which must not affect timezone-naive timestamps.
DST_START_DATE = datetime(2025, 3, 9)


def at(minutes: float) -> datetime:
    return DST_START_DATE + timedelta(minutes=minutes)


def character(id, name="Ana", status="Alive", type="Robot", gender="F", image="a.png"):
    return dict(id=id, name=name, status=status, type=type, gender=gender, image=image)


def episode(
    id, character_ids=(), name="Pilot", air_date="March 4, 2011", code="S01E01"
):
    return dict(
        id=id,
        name=name,
        air_date=air_date,
        episode=code,
        characters=[*map(link, character_ids)],
    )


def location(id, resident_ids=(), name="Harbor", type="Planet", dimension="D-1"):
    return dict(
        id=id,
        name=name,
        type=type,
        dimension=dimension,
        residents=[*map(link, resident_ids)],
    )


def page(*records: object, next_url: str | None = None) -> str:
    return json.dumps(
        {"paging": {"next": next_url, "results": []}, "results": records}, indent=2
    )


def url(endpoint: str, page_number: int) -> str:
    return f"https://catalog.example/api/{endpoint}?page={page_number}"


def to_csv_text(*rows: tuple) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue()


_BODIES = {
    "character": [
        page(
            character(1),
            character("02", EDGE_CASE_TEXT, None, "", "m"),
            character(3, "x" * 40 + "  "),
        ),
        page(
            character(4, "x" * 41),
            character("tmp-5"),
            {"id": 6},
            7,
            None,
            json.dumps(character(8)),
        ),
        page({**character(9), "Name": "other", "extra": {"gender": 1.5}, "flag": True}),
        *(
            "",
            " \n",
            None,
            "{ }",
            "[]",
            "null",
            '""',
            "-0.0",
            "false",
            "true",
            '"0"',
            "[0]",
        ),
        *(
            '{"results": []}',
            '{"results": null}',
            '{"Results": [1]}',
            '{"results": "[1]"}',
        ),
        *(page(character(10))[:-9], page(character(11)) + "x", "{}{}", "<html></html>"),
    ],
    "episode": [
        page(episode(1, [1, "02/", 1, "none", ""]), episode(" 2 ", [], None, None, "")),
        page(episode("2.5", [1]), episode(3, [3], air_date="February 30, 2014")),
        page(
            *(
                {**episode(4), "characters": links}
                for links in (
                    None,
                    link(1),
                    [None],
                    ["https://host/1"],
                    [[link(1)]],
                    [5],
                )
            )
        ),
    ],
    "location": [
        page(
            location(1, [1, 2, 99], None),
            location(MAX_BIGINT, [2], EDGE_CASE_TEXT, "", None),
        )
    ],
    "vehicle": [
        *(page({"id": 1}, next_url=url("vehicle", n)) for n in (1, 4, 9, 9)),
        "{",
    ],
}

_PAGES = [
    (url(endpoint, page_number), endpoint, body)
    for endpoint, bodies in _BODIES.items()
    for page_number, body in enumerate(bodies)
]

_REQUESTS = [(page_url, endpoint, None) for page_url, endpoint, _ in _PAGES]
_REQUESTS += [
    (url("episode", page_number), "episode", page_number)
    for page_number in (50, *range(50, 56))
]

_RESPONSES = [
    (index, page_url, endpoint, at(7 * index), 200, index or None, body)
    for index, (page_url, endpoint, body) in enumerate(_PAGES)
]
_RESPONSES += [
    _RESPONSES[0],
    (100, url("episode", 50), "episode", at(130), 200, 120_001, page(episode(50))),
    (101, url("episode", 51), "episode", at(130), 200, 120_000, page(episode(51, [3]))),
    (102, url("episode", 52), "episode", at(1500), 200, 5, page(episode(52))),
    (103, url("episode", 52), "episode", at(1500), 500, None, '{"error": "internal"}'),
    (104, url("episode", 53), "episode", at(140), None, None, None),
    (105, url("episode", 53), "episode", at(100), 200, 5, page(episode(53))),
    (106, url("episode", 54), "location", at(100), 200, 5, page(episode(54, [1]))),
    (107, url("character", 99), "character", at(-1), 200, 5, page(character(1))),
]

_LANDING_FILES = [
    (page_url, endpoint, at(len(body or "")), body)
    for page_url, endpoint, body in _PAGES[1:]
]
_LANDING_FILES += [
    (url("episode", 55), "location", at(0), page(episode(55, [1]))),
    (url("location", 99), "location", at(0), page(location(1), location(None))),
    (url("episode", 51), "episode", at(0), "{"),
]

_CHARACTER_HEADER = ("id", "name", "status", "type", "gender", "image")
_EPISODE_HEADER = ("id", "name", "air_date", "episode", "char_ids")
_LOCATION_HEADER = ("id", "name", "type", "dimension", "char_ids")

_STAGING_FILES = [
    (
        "character",
        to_csv_text(
            _CHARACTER_HEADER,
            (1, EDGE_CASE_TEXT, "", None, "Male" + " " * 9, "#"),
            ("01",) * 6,
        ),
    ),
    (
        "character",
        to_csv_text(
            _CHARACTER_HEADER,
            (),
            ("",) * 6,
            (),
            (2,) * 5,
            (3,) * 7,
            (4, "🛰" * 41, *"abcd"),
        ),
    ),
    ("character", to_csv_text(_CHARACTER_HEADER[::-1], (5,) * 6)),
    ("character", to_csv_text((*_CHARACTER_HEADER, "extra"), (6,) * 6)),
    ("character", ",".join(_CHARACTER_HEADER)),
    ("character", ""),
    ("character", None),
    (
        "episode",
        to_csv_text(
            _EPISODE_HEADER, *((id, *"abcd") for id in (" 7\t", "+07", MAX_BIGINT + 1))
        ),
    ),
    ("episode", ",".join(_EPISODE_HEADER) + "\n8,\"\",x,y,\"['1', '2']\"\n8.0,a,b,c,d"),
    ("location", to_csv_text(_LOCATION_HEADER, (-1, "n" * 999, *"abc"))),
    ("vehicle", to_csv_text(_CHARACTER_HEADER, (1,) * 6)),
]

_CHARACTERS = [
    character("1"),
    character(" 1", " Ana ", image=None),
    character("+01", gender="female"),
    character("2", EDGE_CASE_TEXT, " dead ", None, " male"),
    character("3", None, None, "  ", None),
    character("4", "ANA\xa0", "ALIVE", gender="mAlE"),
    character("4", status="s" * 101),
    character("5", "Rival"),
    character("05", "rival"),
    character("6", "Ána", "Alıve", "t" * 250 + " "),
    character("7", "ána", "Dead"),
    character("8", "Unknown"),
    character("-9", "a|b"),
    *map(
        character,
        (str(MAX_BIGINT), str(MAX_BIGINT + 1), None, None, "", "7.0", "٣", "\x011"),
    ),
]

_EPISODES = [
    (1, "Pilot", "March 4, 2011", "S01E01", "['1', '2', '02', '3', '4', '6', '99']"),
    (1, " Pilot", "  mARCH  04,  2011 ", "S01E01 ", "[7,-9]"),
    (2, None, "March 4, 2012", "s1e7", "['1', '2', '3', '4', '6', '7', '-9', '99']"),
    (
        3,
        EDGE_CASE_TEXT,
        "March 4, 2013",
        "S02E01\n",
        f"['1', '', 'none', '1.5', '5', '{MAX_BIGINT}']",
    ),
    (4, "", None, None, "['2', '3', '4', '6', '7', '-9']"),
    (5, "Rival", "May 1, 2014", "S03E01", "['1', '2']"),
    (5, "Rival", None, "S03E01", " "),
    (6, "Early", "October 10, 1582", "S0000E0", "['7']"),
    (7, "Alone", "February 29, 2012", "S12345E1", "[]"),
    (MAX_BIGINT, "Last", "December 31, 9999", "S9999E9999", f"['{MAX_BIGINT}', '1']"),
    *(
        (8, "Undated", air_date, "S01E02", None)
        for air_date in ("", "Mar 4, 2011", "May 1, 0000", "May 1,2011")
    ),
    (9, "x" * 101, "February 29, 2013", "S01E03", "['1']"),
    (None, "Nameless", "soon", None, "['1', 'x']"),
]

_LOCATIONS = [
    (1, "Harbor", "Planet", "D-1", "['1', '2', '4', '99', '5']"),
    (2, None, None, None, f"['1', '1', '{MAX_BIGINT}']"),
    (2, None, "unknown", " unkown", "['7']"),
    (3, "Empty", "Planet", "D-1", "[]"),
    (4, "Own", " ", "", "['4']"),
    (10, "Tied", "Planet", "D-1", "['1', '3', '6']"),
    (11, "Void", "Moon", "unknown", None),
    (12, "n" * 301, "Moon", "D-1", "['1']"),
    (13, None, "Moon", "D-1", "['2']"),
    (13, "", "Moon", "D-1", "['2']"),
    (None, "Nowhere", "Moon", "D-1", "['1']"),
]


def _updates(*events: tuple[float, dict]) -> list[tuple]:
    """Build update rows numbered in arrival order, some an hour or more late; duplicate the first."""
    rows = [
        (index, at(minute), at(minute + 59 + index % 3), *record.values())
        for index, (minute, record) in enumerate(events)
    ]
    return [*rows, rows[0]]


TABLES = {
    "page_requests": _REQUESTS,
    "api_responses": _RESPONSES,
    "landing_files": _LANDING_FILES,
    "staging_files": [
        (f"file-{index}.csv", *file) for index, file in enumerate(_STAGING_FILES)
    ],
    "bronze_character": [tuple(record.values()) for record in _CHARACTERS],
    "bronze_episode": _EPISODES,
    "bronze_location": _LOCATIONS,
    "character_updates": _updates(
        (125, character("1", status="Dead")),
        (125, character("01", status="Missing")),
        (150, character("1")),
        (185, character("1", " Ana")),
        (0, character("1")),
        (2000, character("1", "x" * 101)),
        (150, character("2", "", "", "", "")),
        (151, character("20", "x" * 100)),
        *((10, character(id)) for id in (None, None, "", "tmp-1")),
        (-1, character(None)),
    ),
    "episode_updates": _updates(
        (150, episode(1, [1, "01", 2, 20, "none", 77])),
        (125, episode(1, [1, 3])),
        (10, episode(2, [1, 2])),
        (10, episode(2, [])),
        (20, {**episode(3), "characters": None}),
        (
            20,
            {
                **episode(30, (), "", ""),
                "characters": [None, "a/b", link("2/x"), link("")],
            },
        ),
        (1500, episode(30, [1], air_date="soon")),
        (20, episode(None, [1, 1])),
    ),
    "location_updates": _updates(
        (60, location(1, [])),
        (30, location(1, [2, 3, "03"])),
        (30, location(1, [3, 4])),
        (90, {**location(2), "residents": None}),
        (10, location(4, [4, "x"])),
        (10, location(40, [1])),
        (10, location(None, [1])),
    ),
}
