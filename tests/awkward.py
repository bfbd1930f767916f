"""Small random tables full of nulls, duplicates, ties, hot keys and extreme values.

All content is synthetic test data, including the deliberately corrupted records and text.
"""

import csv
import io
import string
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tallyline.sources import tables
from tests.support import write_table

NAN, INFINITY = float("nan"), float("inf")
ANCHOR_ID = "900000001A"
MALFORMED_NUMBERS = ["N/A", "TBA", "1d", "0x1p3", "2005.0", "9" * 20, ".", "#1"]
TOKENS = [
    *(
        "the",
        "The",
        "THE",
        "a",
        "I",
        "b",
        "å",
        "ÄITI",
        "äiti",
        "talot",
        "ta-lo",
        "sama",
        "pitkähkösana",
    ),
    *(
        "word,",
        "U.S.",
        "2nd",
        "co-(op)",
        "-x",
        "x-",
        "a--b",
        "a-.-b",
        "-",
        "",
        "5",
        "naïve",
        "smørrebrød",
    ),
    *(
        "Wikisivu",
        "wi-ki",
        "wi.ki",
        "a\tb",
        "no\N{NO-BREAK SPACE}break",
        "a\N{COMBINING DIAERESIS}iti",
    ),
    *("\N{KELVIN SIGN}elvin", "слово", "hi\N{GRINNING FACE}"),
    *("a]b", "x^y\\z", "q&&r", "z" * 1200),
]


def _make_shot(rng: Random, shot_id: int) -> dict:
    """Generate a shot with skewed keys: one game has a third of the shots, and one team a third of the games."""
    season, game_id = (
        (2022, 1)
        if rng.random() < 1 / 3
        else (rng.randint(2020, 2022), rng.randint(1, 70))
    )
    game_rng = Random(season * 1000 + game_id) if rng.random() < 0.97 else rng
    return {
        "shot_id": shot_id,
        "season": season,
        "game_id": game_id,
        "home_team_code": game_rng.choice(["HOT", "HOT", "HOT", "HOT", "A.B", "a.b"]),
        "away_team_code": game_rng.choice(["HOT", "A.B", "Ä", "ZZZ", "", "HOT "]),
        "is_playoff_game": game_rng.choice([0, 0, 0, 0, 1, 1, 2]),
        "game_time": rng.choice(
            [None, -5, 0, 600, 3600, 3601, *rng.sample(range(3600), 9)]
        ),
        "game_period": rng.choice([None, 1, 2, 3, 4]),
        "team": rng.choice([*["HOME", "AWAY"] * 6, "AWAY ", "", None]),
        "shot_location": rng.choice(["HOMEZONE", "AWAYZONE", "Neu. Zone", None]),
        "shot_event": rng.choice(
            [*["GOAL", "SHOT", "MISS"] * 4, "goal", "BLOCK", None]
        ),
        "home_team_goals": rng.choice([None, 0, 0, 1, 2, 3]) if game_id % 11 else None,
        "away_team_goals": rng.choice([None, -1, 0, 1, 2, 3]) if game_id % 13 else None,
        "home_team_won": rng.choice([0, 1, 0, 1, 2, None]),
        "shot_type": rng.choice(
            ["Wrist", "WRIST", " Wrist ", "Slap", "unknown", "", " ", None]
        ),
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Duplicate a tenth of the rows, repeat one row many times, and shuffle the result."""
    rows = (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 3)
    )
    return rng.sample(rows, len(rows))


def _make_deliveries(rng: Random, shots: list[dict]) -> list[dict]:
    shot_ids = [shot["shot_id"] for shot in rng.sample(shots, 40)] + list(
        range(5000, 5020)
    )
    versions = [_make_shot(rng, rng.choice(shot_ids)) for _ in range(120)] + rng.sample(
        shots, 10
    )
    # Reassign all of one game's shots to a game in a season that is missing from the export.
    reassigned_shots = [
        shot for shot in shots if (shot["season"], shot["game_id"]) == (2020, 2)
    ]
    versions += [{**shot, "season": 2023} for shot in reassigned_shots]
    return [
        {
            **version,
            "delivery_id": i,
            "received_at": datetime(2024, 3, 31) + timedelta(hours=rng.randint(0, 4)),
        }
        for i, version in enumerate(versions)
    ]


def _make_sale(rng: Random, rank: int) -> dict:
    amounts = [0.0, 0.0, 0.01, 0.1, 0.2, 1.005, 0.0025, -0.01, None, NAN, INFINITY]
    return {
        "sales_rank": rank,
        "title": rng.choice(
            [None, 'Say "Hi", Now', "back\\slash\\", "Ääni", *string.ascii_uppercase]
        ),
        "platform": rng.choice([None, "QX", "Zed", "zed"]),
        "release_year": rng.choice([None, 1999, 2000, 2001, 2003, 2009, 2010]),
        "genre": rng.choice([None, "Party", "Quest", "Music"]),
        "publisher": rng.choice(
            [
                None,
                "Big",
                "Big",
                "Big",
                "BIG",
                "Big ",
                "N/A",
                "Ltd, Co",
                f"Small {rank % 40}",
            ]
        ),
        **{column: rng.choice(amounts) for column in tables.TITLE_SALES.columns[6:]},
    }


def _make_chart_line(rng: Random, rank: int) -> str:
    fields = [
        "" if value is None else str(value) for value in _make_sale(rng, rank).values()
    ]
    if rng.random() < 0.6:
        fields[6:] = [rng.choice(["0.10", "2", "+.5", "3.", "-0.25"]) for _ in range(5)]
    if rng.random() < 0.3:
        fields[rng.choice([0, 3, 3, 7])] = rng.choice(MALFORMED_NUMBERS)
    fields = rng.choice(
        [*[fields] * 8, fields[:8], fields[:1], [*fields, ""], [*fields, "surplus"]]
    )
    buffer = io.StringIO()
    csv.writer(
        buffer,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        lineterminator="",
    ).writerow(fields)
    return buffer.getvalue()


def _make_chart_lines(rng: Random) -> list[dict]:
    header = ",".join(tables.TITLE_SALES.columns)
    files = {
        1: [_make_chart_line(rng, rank) for rank in range(300)]
        + ["", "  ", header, ","],
        2: [],
        3: [header],
    }
    files[4] = [_make_chart_line(rng, rank) for rank in range(60)] * 2
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in files.items()
        for line_no, text in enumerate([header, *lines], 1)
    ]


def _make_article_lines(rng: Random) -> list[dict]:
    def make_token() -> str:
        rare_token = "".join(rng.choices("abcä-", k=rng.randint(1, 6)))
        return rng.choice(
            [rng.choice(TOKENS), rng.choice(TOKENS), rare_token, "often", "usein"]
        )

    def make_text(n_tokens: int) -> str:
        return " ".join(make_token() for _ in range(n_tokens))

    line_counts = {
        (1, "en"): 120,
        (2, "fi"): 100,
        (3, "en"): 20,
        (4, "sv"): 20,
        (5, "xx"): 30,
        (6, "EN"): 3,
    }
    lines = [
        {
            "article_id": article_id,
            "line_no": line_no,
            "lang": lang,
            "line_text": make_text(line_no % 14),
        }
        for (article_id, lang), n_lines in line_counts.items()
        for line_no in range(1, n_lines + 1)
    ]
    return [*lines, {"article_id": 7, "line_no": 1, "lang": "fi", "line_text": "1 2 a"}]


def _make_building(rng: Random, index: int) -> dict:
    """Generate a building in one of several clusters of very different density.

    One cluster spans the antimeridian and one is at the pole. Some rows get invalid values.
    """
    latitude, longitude, stddev = rng.choice(
        [
            (61.3, 25.3, 0),
            (61.3, 25.3, 0.0005),
            (61.3, 25.3, 0.03),
            (62, 24, 0.5),
            (-17, 180, 0.02),
            (89.99, 0, 0.01),
        ]
    )
    longitude = (
        rng.uniform(-180, 180) if latitude > 89 else rng.gauss(longitude, stddev)
    )
    position = round(rng.gauss(latitude, stddev), 6), round(
        (longitude + 180) % 360 - 180, 6
    )
    if rng.random() < 0.05:
        position = rng.choice(
            [
                (0, 0),
                (None, 25),
                (61, None),
                (NAN, 25),
                (6.8e6, 3e5),
                (90, 180),
                (-90, -180),
            ]
        )
    return {
        "building_id": f"{index % 700:09d}B",
        "postal_code": rng.choice(
            [*["33720"] * 4, "00100", f"{30000 + index}", None, "", " 33720", "٣٣٧٢٠"]
        ),
        "latitude_wgs84": position[0],
        "longitude_wgs84": position[1],
    }


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    rng = Random(seed)
    shots = [
        _make_shot(rng, shot_id) for shot_id in [*range(-70, 1200), 2**63 - 1, -(2**63)]
    ]
    anchors = [
        (ANCHOR_ID, "33720", 61.31, 25.3),
        (ANCHOR_ID, "33720", 61.3, 25.31),
        (ANCHOR_ID, None, None, None),
    ]
    buildings = [_make_building(rng, i) for i in range(900)]
    requests = [
        (
            request_id,
            rng.choice([None, 1999, 2021, *[2022] * 4]),
            rng.choice([None, 1, 1, request_id]),
            team_code,
        )
        for request_id, team_code in enumerate(
            rng.choices([None, "HOT", "HOT", "HOT", "Ä", "", "NONE"], k=90)
        )
    ]
    rules = [
        ("en", "English", string.ascii_lowercase, ["a", "i"], None),
        ("fi", "Finnish", string.ascii_lowercase + "åäö", [], "wiki"),
        ("xx", "English", "abqrxyzслово]^\\&.", ["b", None], ""),
        ("da", "Danish", string.ascii_lowercase + "æøå", ["i"], None),
    ]
    sites = [
        (5, ANCHOR_ID, "33720", 61.3, 25.3),
        (2, ANCHOR_ID, None, 61.3, 25.3),
        (3, "000000001B", "", 61.32, 25.33),
        (4, "000000002B", "00100", -17.0, -179.999),
        (1, "unknown", "33720", 90.0, 0.0),
        (6, "000000003B", "33720", 91.0, 25.0),
    ]
    table_rows = [
        (tables.SHOTS, _with_duplicates(rng, shots)),
        (tables.LATE_SHOTS, _with_duplicates(rng, _make_deliveries(rng, shots))),
        (tables.LOOKUP_REQUESTS, requests),
        (
            tables.TITLE_SALES,
            _with_duplicates(rng, [_make_sale(rng, rank) for rank in range(500)]),
        ),
        (tables.CHART_CSV_LINES, _make_chart_lines(rng)),
        (tables.ARTICLE_LINES, _make_article_lines(rng)),
        (tables.LANGUAGE_RULES, rules),
        (tables.BUILDINGS, _with_duplicates(rng, buildings) + anchors),
        (tables.ANCHOR_SITES, sites),
    ]
    for table, rows in table_rows:
        write_table(
            output_dir,
            table,
            [
                row if isinstance(row, dict) else dict(zip(table.columns, row))
                for row in rows
            ],
        )
