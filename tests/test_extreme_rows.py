"""Tests for individual rows of extreme size or structure. The data is synthetic and deliberately malformed."""

import json

import pytest

from tallygrove.queries.catalog import discover_queries
from tallygrove.sources.tables import (
    API_RESPONSES,
    ATTEMPTS,
    CSV_LINES,
    MOVES,
    SAVED_FILES,
    WORD_SESSIONS,
)
from tests.odd_tables import START_TIME
from tests.support import Tables, assert_same_rows, write_table
from tests.test_queries import BRUTE_FORCE_QUERIES


@pytest.fixture(scope="module")
def extreme(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("extreme")
    nested_json = "[" * 900 + "]" * 900
    definitions = [json.dumps("long " * 400_000), '"a\\u0000b"', nested_json, "9" * 500]
    bodies = [
        f'[{{"meanings": [{{"definitions": [{{"definition": {text}}}]}}]}}]'
        for text in definitions
    ]
    bodies += [nested_json, "[" * 5_000 + "x", f'["word", {nested_json}]']
    responses = [
        (kind, "word", 200, body, START_TIME)
        for kind in ("word", "clue")
        for body in bodies
    ]
    write_table(
        data_dir,
        API_RESPONSES,
        [(n, *response) for n, response in enumerate(responses)],
    )

    entries = {f"state {n}": {"value": n / 7, "count": n} for n in range(20_000)}
    wide_entry = {"a": {"value": 1, "count": 2} | {f"é{n}": n for n in range(100)}}
    files = [
        json.dumps(entries),
        json.dumps(wide_entry),
        f'{{"a": {{"value": {nested_json}, "count": 1}}}}',
    ]
    write_table(
        data_dir,
        SAVED_FILES,
        [(n, n, "values", START_TIME, body) for n, body in enumerate(files)],
    )

    csv_files = {
        "long/quotes.csv": [
            "a,b",
            '"' + 'x""' * 200_000 + '",1',
            '"' + "x," * 200_000,
            "\x00,2",
            "9" * 400 + ",3",
        ],
        "wide/repeats.csv": [
            ",".join(['"a"'] * 300 + [f"c{n}" for n in range(3_000)]),
            ",".join(['"1"'] * 3_300),
        ],
    }
    write_table(
        data_dir,
        CSV_LINES,
        [
            (path, n, line)
            for path, lines in csv_files.items()
            for n, line in enumerate(lines)
        ],
    )

    letters = [chr(code_point) for code_point in range(0x4E00, 0x4E00 + 300)]
    write_table(data_dir, WORD_SESSIONS, [(1, "".join(letters) * 20, 1, START_TIME)])
    guesses = [" " * 300_000 + "a b", "a" + " " * 300_000, *letters]
    write_table(
        data_dir,
        ATTEMPTS,
        [(1, seq, text, START_TIME, START_TIME) for seq, text in enumerate(guesses)],
    )

    seqs = [-(2**63), -1, 0, 2**63 - 2, 2**63 - 1]
    write_table(
        data_dir,
        MOVES,
        [
            (2**63 - 1, seq, "O", cell, -1, None, START_TIME, START_TIME)
            for cell, seq in enumerate(seqs)
        ],
    )
    return Tables(str(data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "clue_from_response",
        "puzzle_setup_run",
        "value_file_import",
        "csv_bad_lines",
        "csv_schema_inference",
        "word_session_run",
        "episode_states",
    ],
)
def test_query_matches_brute_force_on_extreme_rows(spark, extreme, name):
    assert_same_rows(
        discover_queries()[name](spark, extreme.data_dir),
        BRUTE_FORCE_QUERIES[name](extreme),
    )
