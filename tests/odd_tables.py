"""Generators for a small edge-case test dataset.

All data is synthetic, including the malformed JSON, CSV lines and logs.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tallygrove.sources import tables
from tests.brute_force.games import replay_games
from tests.support import write_table

ORDERS = tables.Table(
    "orders",
    "o_orderkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz",
)
LINE_ITEMS = tables.Table(
    "lineitem", "l_orderkey bigint, l_tax double, l_returnflag string"
)
START_TIME = datetime(2025, 3, 3)
GUEST_PLAYER_ID = 1
PLAYER_IDS = [GUEST_PLAYER_ID, GUEST_PLAYER_ID, GUEST_PLAYER_ID, 2, 3, 4, 5, -6]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]

MALFORMED_JSON = [
    None,
    "",
    " ",
    "[",
    "<p>Busy</p>",
    "['a']",
    '["a",]',
    "[NaN]",
    '["a"] x',
    '["a"]]',
    '["a"],2',
    "[01]",
]
MALFORMED_JSON += [
    '["a\tb"]',
    '{"a": {"value": 1, "count": 1}} {}',
    '{"a": {"value": 1, "count": 1}',
    "﻿[]",
]
WRONG_SCHEMA_JSON = [
    "null",
    "7",
    '"text"',
    "true",
    "[]",
    "{}",
    "[null]",
    "[1]",
    "[[]]",
    '[["a"]]',
    "[{}]",
    '"[1]"',
]

CSV_FILES = {
    "top.csv": "a,b\n1,x\n2,y",
    "blank/only.csv": "\n  \n",
    "broken/header.csv": '\nna"me,b\n1,2\n\n"x',
    "broken/lines.csv": 'a,b\n"x"y,1\nx"y,1\n"open,1\n1,2,\n1,2,3\n""\n,\n\t\n"a,""b""",""""\n "x",1\n"x" ,1\n1\n1',
    "names/repeats.csv": 'a,a,,A,a.1,a,Unnamed: 2,file_path,"x,`y`.z", a\n1,2,3,4,5,6,7,8,9,10',
    "names/empty.csv": ",,\n1,,x",
    "names/no_records.csv": "a,zz",
    "types/numbers.csv": (
        "big,edge,exp,spaced,huge,suffix,hex,digits,dot,tab\n"
        "9223372036854775808,9223372036854775807,1e3, 7 ,1e999,1d,0x10,١,.,\t1\n"
        "1,-9223372036854775808,-.5E-2,+08,1,2f,1,2,1.,2"
    ),
    "types/words.csv": 'flag,mixed,infinite,marker,gone\nTRUE,true,inf,NA ,NA\nfalse,1,Infinity,none,"null"\n,x,1,N/A,',
    "types/flat.csv": "constant,close,zero,vast\n5,100000000000000000,-0.0,1e17\n5.0,100000000000000016,0,1e17",
    "types/widen.csv": "flag,edge,mixed,gone,spaced\n1,0.5,TRUE,False,3",
    "ten/a.csv": "x,y\n"
    + "\n".join(f"a,{n}\nb,{n}.0" for n in range(10))
    + "\n,11\na,-0",
    "eleven/a.csv": "x,y\n" + "\n".join(f"a,{n}" for n in range(11)),
    "alone/a.csv": "y\n1\n2",
    "called/a.csv": "x, TarGet\t,target,y\n1,true,2,3\n2,FALSE,3,4\n3,True,3,4",
    "texts/a.csv": "x,y\n" + "\n".join(f"{c},{c * 2}" for c in "𐐀￮aAbB éeZzYy"),
    "apart/a.csv": "x,y\n1,2",
    "apart/b.csv": "y,z\n1,2",
    "data/.hidden.csv": "target\n1",
    "data/UPPER.CSV": "target\n1",
    "data/nested/inner.csv": "target\n1",
    "database/other.csv": "target\n1",
    "intake/header_only.csv": "student_no,score",
    "intake/void.csv": " ",
    "intake/unrelated.csv": "remark\nhello",
    "intake/no_truth.csv": "hours,score\n3,NA",
    "intake/text_truth.csv": "hours,score,school\n3,12,1\n4,good,2",
}


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    raw_moves = _generate_moves(rng)
    moves = [
        (game.player, move)
        for game in replay_games({"moves": raw_moves})
        for move in game.moves
    ]
    nodes, edges = _generate_graph(rng)
    for table, rows in {
        tables.MOVES: _with_duplicates(rng, raw_moves),
        tables.BOARDS: _generate_boards(rng, moves),
        tables.Q_VALUES: _generate_q_values(rng, moves),
        tables.STATE_VALUES: _generate_state_values(rng, moves),
        tables.SAVED_FILES: _generate_saved_files(rng),
        tables.GRAPH_NODES: nodes,
        tables.GRAPH_EDGES: _with_duplicates(rng, edges),
        tables.WORD_SESSIONS: _generate_sessions(rng),
        tables.ATTEMPTS: _with_duplicates(rng, _generate_attempts(rng)),
        tables.API_RESPONSES: _with_duplicates(rng, _generate_responses(rng)),
        tables.CSV_LINES: _with_duplicates(rng, _generate_csv_lines(rng)),
        tables.STUDENT_RECORDS: _generate_students(rng),
        ORDERS: [
            (
                n,
                rng.choice(["F", "", None]),
                rng.choice([n / 10] * 9 + NON_FINITE_VALUES),
            )
            for n in range(90)
        ],
        LINE_ITEMS: [(n, n % 11 / 100, "N" if n % 11 else None) for n in range(40)],
    }.items():
        write_table(data_dir, table, rows)
    return str(data_dir)


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp from a range of a few weeks, at two-day granularity so ties are common."""
    return START_TIME + timedelta(days=2 * rng.randrange(-1, 13))


def _generate_moves(rng: random.Random) -> list[dict]:
    rows = []
    for episode in range(-3, 260):
        cells = [4, 0][: rng.randrange(3)] + rng.sample(
            range(9), rng.choice([0, 3, 9, 9, 9])
        )
        for _ in range(200 if episode == 5 else rng.randrange(3)):
            cells.insert(rng.randint(0, len(cells)), rng.choice([None, -1, 9, 4]))
        player = rng.choice(PLAYER_IDS)
        engine = rng.choice(["minimax", "Minimax", "", None])
        for seq, cell in zip(sorted(rng.sample(range(-5, 400), len(cells))), cells):
            mark = rng.choice(["X", "O", "O", "o", None])
            move_player = player if rng.random() < 0.9 else 9
            rows.append(
                (
                    episode,
                    seq,
                    mark,
                    cell,
                    move_player,
                    engine,
                    _random_timestamp(rng),
                    _random_timestamp(rng),
                )
            )
    return [dict(zip(tables.MOVES.columns, row)) for row in rows]


def _generate_boards(rng: random.Random, moves: list) -> list[tuple]:
    rows = [
        (rng.choice([player, player, None]), move.mark, [list(move.before)])
        for player, move in moves[::5]
    ]
    for _ in range(200):
        cells = rng.choices("XO-- ", k=9)
        split_at = rng.randrange(10)
        rows.append(
            (
                rng.choice(PLAYER_IDS),
                rng.choice(["X", "O", "O", "o", None]),
                [cells[:split_at], [], cells[split_at:]],
            )
        )
    invalid_grids = [
        None,
        [],
        [None, list("-" * 9)],
        [list("-" * 8)],
        [list("-" * 10)],
        [["XO", "", *"-------"]],
    ]
    invalid_grids += [[[cell, *"--------"]] for cell in (None, "", "x", "  ")]
    rows += [
        (GUEST_PLAYER_ID, "O", grid)
        for grid in [
            *invalid_grids,
            [list("XXXOOO---")],
            [list("XOXXOOOXX")],
            [list(" " * 9)],
        ]
    ]
    return [
        (board_id, *row, _random_timestamp(rng)) for board_id, row in enumerate(rows)
    ]


def _generate_q_values(rng: random.Random, moves: list) -> list[tuple]:
    keys = {
        (player, m.mark, rng.choice([m.before] * 3 + [m.after]), rng.randrange(9))
        for player, m in moves[::2]
    }
    keys |= {
        (77, "O", "-" * 9, 0),
        (GUEST_PLAYER_ID, "O", "XOXXOOOXX", 1),
        (GUEST_PLAYER_ID, "X", "XOXXOOOXX", 1),
    }
    return [
        (*key, rng.choice([-0.5, -0.1, -0.0, 0.0, 0.25, rng.uniform(-3, 3)]))
        for key in sorted(keys)
    ]


def _generate_state_values(rng: random.Random, moves: list) -> list[tuple]:
    keys = {(player, move.after) for player, move in moves[::3]} | {(77, "O--------")}
    return [
        (*key, rng.choice([-1.0, 0.0, 1 / 3, 1e-17, 1.0]), rng.randint(1, 9))
        for key in sorted(keys)
    ]


def _generate_saved_files(rng: random.Random) -> list[tuple]:
    counts = [
        "1.0",
        "1e2",
        '"3"',
        "true",
        "null",
        "-0",
        "-4",
        str(2**63 - 1),
        str(2**63),
        "[1]",
    ]
    values = [
        "1",
        "-2.5e-3",
        '"0.5"',
        "false",
        "null",
        "0.1234567890123456789012345678901234567890123",
        "{}",
    ]
    entries = [f'{{"value": 0.5, "count": {count}}}' for count in counts]
    entries += [f'{{"count": 2, "note": [], "value": {value}}}' for value in values]
    entries += [
        "null",
        "0.25",
        "[]",
        '"{}"',
        '{"Value": 1, "count": 1}',
        '{"value": "x", "value": 2, "count": 1}',
    ]
    valid_entry = '{"value": 1, "count": 1}'
    value_bodies = [
        "{"
        + ", ".join(f'"state {n}": {entry}' for n, entry in enumerate(entries))
        + "}",
        f' {{"a": {valid_entry}, "b": 1, "a": 2, "b": {valid_entry}, "": {valid_entry}, "\\u00e9.[0]": {valid_entry}}}\n',
    ]
    history_bodies = [
        '["4,0,7", "4,0,7", 7, null, {"cells": [4]}, "", "\\ud83d\\ude42", ["4"], true, "7"]',
        '["1"]',
    ]
    bodies = [
        ("values", body) for body in value_bodies + MALFORMED_JSON + WRONG_SCHEMA_JSON
    ]
    rows = [(player, *file, START_TIME) for player, file in enumerate(bodies)]
    bodies = [
        ("history", body)
        for body in history_bodies + MALFORMED_JSON + WRONG_SCHEMA_JSON
    ]
    rows += [(player, *file, START_TIME) for player, file in enumerate(bodies, 1)]
    older_versions = [
        (player, kind, body, START_TIME - timedelta(rng.randrange(2)))
        for player in range(0, 40, 2)
        for kind, body in [
            ("values", f'{{"old": {valid_entry}}}'),
            ("history", '["old"]'),
        ]
    ]
    newer_of_other_kind = [(1, "Values", "{}", START_TIME + timedelta(1))]
    files = older_versions + rows + newer_of_other_kind
    return [
        (n, player, kind, saved_at, body)
        for n, (player, kind, body, saved_at) in enumerate(files)
    ]


def _generate_graph(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    def random_score(node: int) -> float | None:
        is_leaf = node < 100 and rng.random() < (0.9 if node < 25 else 0.1)
        return rng.choice(
            [-2.0, -0.0, 0.0, 1.5, 3.0, rng.random()] if is_leaf else NON_FINITE_VALUES
        )

    nodes = [
        (node, rng.choice([True, True, False, None]), random_score(node))
        for node in range(160)
    ]
    edges = [
        (node, rng.randint(-1, 2), rng.randrange(-2, node))
        for node in range(100)
        for _ in range(node % 4)
    ]
    chain = [(node, 7, node - 1) for node in range(100, 150)]
    chain += [(node, 8, rng.randrange(25)) for node in range(100, 130, 9)]
    cycles = [
        (150, 0, 150),
        (151, 0, 152),
        (152, 0, 153),
        (153, 0, 151),
        (153, 1, 5),
        (154, 0, 151),
        (154, 1, 60),
    ]
    return nodes, [*edges, *chain, *cycles, (155, 0, 154), (155, 1, 150), (999, 0, 156)]


SECRETS = [
    None,
    "",
    "a",
    "ab",
    "AB",
    "ABBA",
    "a-b",
    " ab",
    "straße",
    "é",
    "é",
    "𐐨字",
    "ıi",
    "PYTHON",
]


def _generate_sessions(rng: random.Random) -> list[tuple]:
    return [
        (session, rng.choice(SECRETS), GUEST_PLAYER_ID, _random_timestamp(rng))
        for session in range(150)
    ]


def _generate_attempts(rng: random.Random) -> list[tuple]:
    guesses = [
        *"aabbABstrexyzqwÉéı𐐨字ß7²-_ 🙂ŉǆ",
        None,
        "",
        " a",
        "b\t",
        " s　",
        "e\n",
        "ab",
        "a b",
        "é",
    ]
    return [
        (
            session,
            seq,
            rng.choice(guesses),
            _random_timestamp(rng),
            _random_timestamp(rng),
        )
        for session in range(5, 160)
        for seq in rng.sample(
            range(-3, 500), 300 if session == 9 else rng.choice([1, 4, 12, 20])
        )
    ]


def _generate_responses(rng: random.Random) -> list[tuple]:
    json_values = ["null", "[]", "{}", '""', "0", "-0.0", "0e5", "0.5", "false", "true"]
    json_values += ['"x"', "[1]", "[null]", "[{}]", "[[]]", '{"a": 1}']
    definitions = [
        json.dumps(text)
        for text in (" padded ", "x" * 120, "🙂" * 121, 'a "quoted"\nline', "[1]")
    ] * 12
    clue_bodies = [f'[{{"meanings": {value}}}]' for value in json_values]
    clue_bodies += [
        f'[{{"meanings": [{{"definitions": {value}}}]}}]' for value in json_values
    ]
    clue_bodies += [
        f'[{{"meanings": 1, "meanings": [{{"definitions": [{{"definition": {text}}}, 2]}}, 3]}}, 4]'
        for text in json_values + definitions
    ]
    word_bodies = [json.dumps([word, 1]) for word in SECRETS + ["unheard of"]] * 2
    rows = [
        ("clue", rng.choice(SECRETS), 200, body)
        for body in clue_bodies + MALFORMED_JSON + WRONG_SCHEMA_JSON
    ]
    rows += [
        ("word", None, 200, body)
        for body in word_bodies + MALFORMED_JSON + WRONG_SCHEMA_JSON
    ]
    rows += [
        (kind, word, rng.choice([None, 404, 500]), body)
        for kind, word, _, body in rng.sample(rows, 30)
    ]
    rows.append(("Clue", "ab", 200, clue_bodies[-1]))
    return [
        (response_id, *row, _random_timestamp(rng))
        for response_id, row in enumerate(rows)
    ]


def generate_exam_csv(
    rng: random.Random, header: str, n_records: int, gaps: tuple[str, ...] = ("", "NA")
) -> str:
    """Generate a CSV of exam results whose score and standing depend on hours and tutoring."""
    lines = [header]
    for _ in range(n_records):
        hours = rng.randrange(200) / 10
        tutored = rng.choice(["true", "TRUE", "False", "false"])
        score = 3 * hours + 20 * (tutored.lower() == "true") + rng.gauss(0, 2)
        fields = {
            "hours": f"{hours}",
            "tutored": tutored,
            "score": f"{score:.1f}",
            " Target ": "Merit" if score > 50 else "pass" if score > 30 else "resit",
            "school": rng.choice(
                ["north", "North", '"south, upper"', "Öst"]
                + ["rare"] * (n_records < 20)
            ),
            "programme": rng.choice(["arts", "science", "True", "true"]),
            "transport": rng.choice(["bus", "walk"]),
        }
        record = [fields.get(name, str(rng.randrange(5))) for name in header.split(",")]
        lines.append(
            ",".join(
                rng.choice(gaps) if rng.random() < 0.02 else field for field in record
            )
        )
    return "\n".join(lines)


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    header = "student_no,school,programme,tutored,transport,hours,attendance,absences,prior_grade,score"
    files = CSV_FILES | {
        "data/a [1] (copy) 50%+.csv": generate_exam_csv(rng, header, 80),
        "data/_draft.csv": generate_exam_csv(rng, header, 30) + '\n1,"cut of',
        "data/reversed.csv": generate_exam_csv(
            rng, ",".join(reversed(header.split(","))), 40
        ),
        "data/short.csv": generate_exam_csv(rng, "school,tutored,score", 10),
        "data/z_coded.csv": f"{header}\n1,7,arts,true,bus,1,1,1,1,23",
        "intake/_first.csv": generate_exam_csv(rng, header, 40, gaps=("", "many"))
        + "\n1,7,arts,true,bus,1,1,1,1,23",
        "intake/renamed.csv": generate_exam_csv(
            rng, "School,hours,tutored,extra,programme", 10
        ),
        "intake/few [é] 5%+.csv": generate_exam_csv(rng, header, 15),
        "outcomes/a.csv": generate_exam_csv(rng, "school, Target ,hours,tutored", 120),
        "outcomes/b.csv": generate_exam_csv(rng, "tutored,hours", 10),
        "outcomes/c.csv": "hours, Target \n3,unheard of",
    }
    return [
        (path, 2 * n + 1, line)
        for path, text in files.items()
        for n, line in enumerate(text.split("\n"))
    ]


def _generate_students(rng: random.Random) -> list[dict]:
    def maybe_non_finite(value: float) -> float | None:
        return rng.choice(NON_FINITE_VALUES) if rng.random() < 0.06 else value

    def choose_or_null(*values: object) -> object:
        return None if rng.random() < 0.05 else rng.choice(values)

    categories = [
        "",
        "a",
        "A",
        "a ",
        "NA",
        "é",
        "é",
        "\U00010400",
        "￮",
        "x=y",
        "b",
        "c",
    ]
    rows = [
        {
            "record_id": record_id,
            "sheet": choose_or_null("big", "big", "big", "big", "Big", ""),
            "recorded_on": choose_or_null(
                date(2025, 3, 3), date(2025, 3, 23), date(2025, 3, 24)
            ),
            "school": choose_or_null(*categories),
            "programme": choose_or_null(
                "arts", "science", f"rare {record_id}" if record_id % 9 == 0 else ""
            ),
            "mentor": choose_or_null(f"m{record_id}", "m0"),
            "tutored": choose_or_null(True, False),
            "clubs": choose_or_null([], ["chess"]),
            "hours": maybe_non_finite(rng.choice([0.0, -0.0, 2.5, -1e6])),
            "attendance": maybe_non_finite(rng.randrange(31) / 30),
            "absences": choose_or_null(0, 3),
            "prior_grade": maybe_non_finite(50.0),
            "forecast_score": maybe_non_finite(rng.randrange(100) / 10),
            "forecast_standing": choose_or_null(*categories),
            "standing": choose_or_null(*categories),
            "score": maybe_non_finite(rng.randrange(100) / 10),
        }
        for record_id in range(500)
    ]
    return [
        *rows,
        {"record_id": -1, "sheet": "single", "forecast_score": 1.0, "score": 3.0},
        {"record_id": -2},
    ]
