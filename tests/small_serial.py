"""Three API pages for a fictional series, with hand-computed expected warehouse contents."""

from __future__ import annotations

from datetime import date

from tests.odd_inputs import character, episode, location, page

QUOTED_NAME = 'Bo "B", Jr.'
ROBOT_ATTRIBUTES = ("unknown", "Robot", "male")
ARRIVAL_ATTRIBUTES = (date(2013, 12, 2), "S01E01")
SEQUEL_ATTRIBUTES = (date(2014, 1, 13), "unknown")

PAGES = {
    "character": page(
        character(1, " Ada ", "Alive", "", "Female"),
        character(2, QUOTED_NAME, None, "Robot", "m"),
        character(3, None, "Dead", "  ", " male"),
        character(4, "Zoë", "unknown", None, None, None),
    ),
    "episode": page(
        episode(10, [1, 2], " Arrival", "December 2, 2013", "S01E01"),
        episode(11, ["2/", 99], None, "January 13, 2014", None),
        episode(12, [], "Silence", None, "S01E03"),
    ),
    "location": page(
        location(1, [2, 3, 99], "Harbor ", "Planet", ""),
        location(2, [], "Void", "Station", "D-2"),
        location(7, [2], None, None, " D-7"),
    ),
}

EXPECTED_SILVER = {
    "dim_character": [
        (1, "Ada", "Alive", "unkown", "female"),
        (2, QUOTED_NAME, *ROBOT_ATTRIBUTES),
        (3, "unknown", "Dead", "", "unkown"),
        (4, "Zoë", "unknown", "unkown", "unkown"),
    ],
    "dim_episode": [
        (10, "Arrival", *ARRIVAL_ATTRIBUTES),
        (11, "unkown", *SEQUEL_ATTRIBUTES),
        (12, "Silence", None, "S01E03"),
    ],
    "dim_location": [
        (1, "Harbor", "Planet", "unkown"),
        (2, "Void", "Station", "D-2"),
        (7, None, "unknown", "D-7"),
    ],
    "bridge_episode_character": [(10, 1), (10, 2), (11, 2), (11, 99)],
    "bridge_location_character": [(1, 2), (1, 3), (1, 99), (7, 2)],
}

EXPECTED_GOLD = {
    "character_episode_view": [
        (1, 10, "Ada", "Arrival", "Alive", "unkown", "female", *ARRIVAL_ATTRIBUTES),
        (2, 10, QUOTED_NAME, "Arrival", *ROBOT_ATTRIBUTES, *ARRIVAL_ATTRIBUTES),
        (2, 11, QUOTED_NAME, "unkown", *ROBOT_ATTRIBUTES, *SEQUEL_ATTRIBUTES),
    ],
    "character_location_view": [
        (1, QUOTED_NAME, "Harbor", "male", "Planet", "unkown", "unknown", "Robot"),
        (1, "unknown", "Harbor", "unkown", "Planet", "unkown", "Dead", ""),
        (7, QUOTED_NAME, None, "male", "unknown", "D-7", "unknown", "Robot"),
    ],
    "character_episode_location_view": [
        (
            2,
            10,
            1,
            QUOTED_NAME,
            "Arrival",
            "Harbor",
            *ROBOT_ATTRIBUTES,
            *ARRIVAL_ATTRIBUTES,
            "Planet",
            "unkown",
        ),
        (
            2,
            10,
            7,
            QUOTED_NAME,
            "Arrival",
            None,
            *ROBOT_ATTRIBUTES,
            *ARRIVAL_ATTRIBUTES,
            "unknown",
            "D-7",
        ),
        (
            2,
            11,
            1,
            QUOTED_NAME,
            "unkown",
            "Harbor",
            *ROBOT_ATTRIBUTES,
            *SEQUEL_ATTRIBUTES,
            "Planet",
            "unkown",
        ),
        (
            2,
            11,
            7,
            QUOTED_NAME,
            "unkown",
            None,
            *ROBOT_ATTRIBUTES,
            *SEQUEL_ATTRIBUTES,
            "unknown",
            "D-7",
        ),
    ],
}

# Ada has no location, but her ID matches that of Harbor, which has three bridge rows.
EXPECTED_LEGACY = [
    (1, "Ada", "Harbor", "female", "Planet", "unkown", "Alive", "unkown")
] * 3
