"""Reference implementations that replay word sessions attempt by attempt and parse API responses with Python's JSON parser."""

from collections import Counter
from statistics import fmean

from tests.brute_force.games import grouped
from tests.brute_force.learning import NOT_JSON, parse_json


class Session:
    def __init__(self, row):
        self.id = row["session_id"]
        self.secret = (row["secret"] or "").upper()
        self.started_at = row["started_at"]
        self.counted = set()
        self.typed = set()
        self.progress = []
        self.end_seq = None

    @property
    def misses(self):
        return sorted(self.counted - set(self.secret))

    @property
    def status(self):
        if self.secret and set(self.secret) <= self.counted:
            return "won"
        return "lost" if len(self.misses) == 6 else "open"

    def shown(self):
        is_lost = self.status == "lost"
        display = " ".join(
            c if c in self.counted or is_lost else "_" for c in self.secret
        )
        return 6 - len(self.misses), ", ".join(self.misses), display

    def attempt(self, seq, letter):
        self.typed.add(letter)
        if self.status != "open":
            return "after_end"
        if letter is None or letter in self.counted:
            return "repeat" if letter else "invalid"
        self.counted.add(letter)
        self.end_seq = None if self.status == "open" else seq
        remaining, wrong_letters, display = self.shown()
        self.progress.append(
            (
                seq,
                letter,
                letter in self.secret,
                remaining,
                wrong_letters,
                self.status,
                display,
            )
        )
        return "hit" if letter in self.secret else "miss"


def normalize_letter(raw_text):
    text = (raw_text or "").strip().upper()
    return text if len(text) == 1 and text.isalpha() else None


def replay_sessions(tables):
    sessions = {row["session_id"]: Session(row) for row in tables["word_sessions"]}
    attempts = {
        (row["session_id"], row["seq"]): normalize_letter(row["raw_text"])
        for row in tables["attempts"]
    }
    outcomes = [
        (
            session_id,
            seq,
            letter,
            (
                sessions[session_id].attempt(seq, letter)
                if session_id in sessions
                else "no_session"
            ),
        )
        for (session_id, seq), letter in sorted(attempts.items())
    ]
    return list(sessions.values()), outcomes


def classify_attempts(tables):
    return replay_sessions(tables)[1]


def word_session_run(tables):
    return [
        (
            s.id,
            s.secret,
            s.status,
            len(s.counted & set(s.secret)),
            *s.shown(),
            s.end_seq,
        )
        for s in replay_sessions(tables)[0]
    ]


def session_progress(tables):
    return [
        (s.id, step_number, *step)
        for s in replay_sessions(tables)[0]
        for step_number, step in enumerate(s.progress, 1)
    ]


def secret_coverage(tables):
    for s in replay_sessions(tables)[0]:
        uncovered = "".join(sorted(set(s.secret) - s.typed))
        yield s.id, len(set(s.secret)), uncovered, not uncovered, s.secret.isalpha()


def word_difficulty(tables):
    for secret, sessions in grouped(
        replay_sessions(tables)[0], lambda s: s.secret
    ).items():
        status_counts = Counter(s.status for s in sessions)
        miss_counts = [len(s.misses) for s in sessions if s.status != "open"]
        metrics = (
            (status_counts["lost"] / len(miss_counts), fmean(miss_counts))
            if miss_counts
            else (None, None)
        )
        yield secret, status_counts["won"], status_counts["lost"], status_counts[
            "open"
        ], *metrics


def letter_hit_rates(tables):
    for length, sessions in grouped(
        replay_sessions(tables)[0], lambda s: len(s.secret)
    ).items():
        attempts = Counter(step[1] for s in sessions for step in s.progress)
        hits = Counter(step[1] for s in sessions for step in s.progress if step[2])
        for rank, c in enumerate(
            sorted(attempts, key=lambda c: (-hits[c] / attempts[c], -attempts[c], c)), 1
        ):
            yield length, c, attempts[c], hits[c], hits[c] / attempts[c], rank


def replies(tables, kind):
    responses_by_id = {
        row["response_id"]: row
        for row in tables["api_responses"]
        if row["kind"] == kind
    }
    return sorted(
        responses_by_id.values(),
        key=lambda row: (row["fetched_at"], row["response_id"]),
    )


def extract_secret(response):
    match response["status"], parse_json(response["body"]):
        case 200, [str(word), *_]:
            return word.upper()


def extract_clue(response):
    error = "error", f"No clue found for the {(response['word'] or '').upper()}"
    value = parse_json(response["body"])
    if response["status"] is None or (response["status"] == 200 and value is NOT_JSON):
        return error
    if response["status"] != 200 or not isinstance(value, list) or not value:
        return "none", None
    for field, expected_type in (
        ("meanings", list),
        ("definitions", list),
        ("definition", str),
    ):
        if not isinstance(value[0], dict):
            return error
        value = value[0].get(field)
        if not value:
            return "none", None
        if not isinstance(value, expected_type):
            return error
    return "found", value if len(value) <= 120 else f"{value[:117]}..."


def clue_from_response(tables):
    return [
        (r["response_id"], (r["word"] or "").upper(), *extract_clue(r))
        for r in replies(tables, "clue")
    ]


def puzzle_setup_run(tables):
    clues = {
        r["word"].upper(): (r["response_id"], extract_clue(r)[1])
        for r in replies(tables, "clue")
        if r["word"] is not None
    }
    for response in replies(tables, "word"):
        is_fallback = extract_secret(response) is None
        secret = "PYTHON" if is_fallback else extract_secret(response)
        clue = clues.get(secret, (None, f"No clue found for the {secret}"))
        yield response["response_id"], secret, is_fallback, *clue, " ".join(
            "_" * len(secret)
        )


def response_health(tables):
    is_usable = {
        "word": lambda r: extract_secret(r) is not None,
        "clue": lambda r: extract_clue(r)[0] == "found",
    }
    for kind in is_usable:
        for day, rows in grouped(
            replies(tables, kind), lambda row: row["fetched_at"].date()
        ).items():
            status_counts = Counter(row["status"] for row in rows)
            n_usable = sum(map(is_usable[kind], rows))
            n_http_errors = len(rows) - status_counts[None] - status_counts[200]
            yield day, kind, status_counts[None], n_http_errors, status_counts[
                200
            ] - n_usable, n_usable, n_usable / len(rows)


def group_valid_clues_by_word(tables):
    valid_responses = [
        r
        for r in replies(tables, "clue")
        if r["word"] and extract_clue(r)[0] == "found"
    ]
    return grouped(valid_responses, lambda r: r["word"].upper())


def session_clues(tables):
    clues = group_valid_clues_by_word(tables)
    for session in replay_sessions(tables)[0]:
        available = [
            r for r in clues[session.secret] if r["fetched_at"] <= session.started_at
        ]
        latest_clue = (
            (available[-1]["response_id"], extract_clue(available[-1])[1])
            if available
            else (None, None)
        )
        yield session.id, session.status, *latest_clue
