"""Reference implementations of the tic-tac-toe queries, replaying each game one click at a time."""

from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import datetime
from functools import cache
from statistics import fmean
from typing import NamedTuple

RESULT = {"O": 1, "X": -1, "draw": 0}
OTHER = {"X": "O", "O": "X"}


class Move(NamedTuple):
    ply: int
    seq: int
    mark: str
    action: int
    before: str
    after: str
    status: str


@dataclass
class Game:
    id: int
    player: int
    engine: str | None
    first_mark: str
    started_at: datetime
    state: str = "-" * 9
    outcome: str = "open"
    ended_at: datetime | None = None
    moves: list[Move] = field(default_factory=list)
    verdicts: list[tuple] = field(default_factory=list)

    def click(self, seq, cell, played_at):
        if self.outcome != "open":
            self.verdicts.append((seq, cell, "after_end", None, None))
        elif cell not in range(9):
            self.verdicts.append((seq, cell, "bad_cell", None, None))
        elif self.state[cell] != "-":
            self.verdicts.append((seq, cell, "taken", None, None))
        else:
            mark = OTHER[self.moves[-1].mark] if self.moves else self.first_mark
            before, self.state = self.state, place_mark(self.state, cell, mark)
            self.outcome = get_outcome(self.state)
            self.ended_at = None if self.outcome == "open" else played_at
            self.moves.append(
                Move(
                    len(self.moves) + 1,
                    seq,
                    mark,
                    cell,
                    before,
                    self.state,
                    self.outcome,
                )
            )
            self.verdicts.append((seq, cell, "accepted", len(self.moves), mark))

    @property
    def pattern(self):
        return ",".join(str(move.action) for move in self.moves if move.mark == "X")


def grouped(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def place_mark(state, cell, mark):
    return state[:cell] + mark + state[cell + 1 :]


def get_free_cells(state):
    return [cell for cell in range(9) if state[cell] == "-"]


def get_outcome(state):
    lines = [
        state[:3],
        state[3:6],
        state[6:],
        state[::3],
        state[1::3],
        state[2::3],
        state[::4],
        state[2:7:2],
    ]
    return (
        "O"
        if "OOO" in lines
        else "X" if "XXX" in lines else "open" if "-" in state else "draw"
    )


@cache
def solve(state, mark):
    """Return the minimax value and the cells that achieve it."""
    if get_outcome(state) != "open":
        return 10 * RESULT[get_outcome(state)], []
    values = {
        cell: solve(place_mark(state, cell, mark), OTHER[mark])[0]
        for cell in get_free_cells(state)
    }
    best_value = (max if mark == "O" else min)(values.values())
    return best_value, [cell for cell, value in values.items() if value == best_value]


def replay_games(tables):
    games = {}
    for (episode_id, seq), row in sorted(
        {(row["episode_id"], row["seq"]): row for row in tables["moves"]}.items()
    ):
        if episode_id not in games:
            first_mark = "O" if row["first_mark"] == "O" else "X"
            games[episode_id] = Game(
                episode_id,
                row["player_id"],
                row["engine"],
                first_mark,
                row["played_at"],
            )
        games[episode_id].click(seq, row["cell"], row["played_at"])
    return list(games.values())


def get_finished_games(tables):
    return sorted(
        (g for g in replay_games(tables) if g.outcome != "open"),
        key=lambda g: (g.ended_at, g.id),
    )


def count_outcomes(games):
    counts = Counter(game.outcome for game in games)
    return counts["X"], counts["O"], counts["draw"], counts["open"]


def episode_log_ingest(tables):
    return [
        (game.id, *verdict)
        for game in replay_games(tables)
        for verdict in game.verdicts
    ]


def episode_states(tables):
    return [(game.id, *move) for game in replay_games(tables) for move in game.moves]


def episode_outcomes(tables):
    for g in replay_games(tables):
        yield g.id, g.player, g.engine, g.first_mark, len(
            g.moves
        ), g.state, g.outcome, g.started_at, g.ended_at


def episode_transitions(tables):
    for game in get_finished_games(tables):
        for move in game.moves:
            yield game.id, move.ply, move.mark, move.before, move.action, RESULT[
                game.outcome
            ], next_state(move)


def next_state(move):
    return move.after if move.status == "open" else None


def outcome_scoreboard(tables):
    return [
        (player, *count_outcomes(games))
        for player, games in grouped(replay_games(tables), lambda g: g.player).items()
    ]


def running_scoreboard(tables):
    running_counts = defaultdict(Counter)
    for game in get_finished_games(tables):
        counts = running_counts[game.player]
        counts[game.outcome] += 1
        yield game.id, game.player, counts.total(), game.outcome, counts["X"], counts[
            "O"
        ]


def engine_daily_results(tables):
    for key, games in grouped(
        replay_games(tables), lambda g: (g.started_at.date(), g.engine, g.first_mark)
    ).items():
        finished = [game for game in games if game.outcome != "open"]
        means = (
            (
                fmean(RESULT[g.outcome] for g in finished),
                fmean(len(g.moves) for g in finished),
            )
            if finished
            else (None, None)
        )
        yield *key, *count_outcomes(games), *means


def opening_results(tables):
    for (mark, opening), games in grouped(
        get_finished_games(tables), lambda g: (g.first_mark, g.moves[0].action)
    ).items():
        rows = []
        for reply, reply_games in grouped(games, lambda g: g.moves[1].action).items():
            counts = Counter(game.outcome for game in reply_games)
            value = (counts[OTHER[mark]] - counts[mark]) / counts.total()
            rows.append(
                (
                    mark,
                    opening,
                    reply,
                    counts.total(),
                    counts[mark],
                    counts[OTHER[mark]],
                    counts["draw"],
                    value,
                )
            )
        for rank, row in enumerate(sorted(rows, key=lambda row: (-row[-1], row[2])), 1):
            yield *row, rank


def top_player_patterns(tables):
    for player, games in grouped(
        get_finished_games(tables), lambda g: g.player
    ).items():
        patterns = sorted(
            grouped(games, lambda g: g.pattern).items(),
            key=lambda item: (-len(item[1]), item[0]),
        )
        for rank, (pattern, pattern_games) in enumerate(patterns[:3], 1):
            yield player, rank, pattern, len(pattern_games), count_outcomes(
                pattern_games
            )[0], len(pattern_games) / len(games)


def move_blunders(tables):
    for game in replay_games(tables):
        for move in game.moves:
            (value_before, best_cells), (value_after, _) = solve(
                move.before, move.mark
            ), solve(move.after, OTHER[move.mark])
            if value_before != value_after:
                yield game.id, move.ply, move.mark, move.action, value_before, value_after, best_cells[
                    0
                ]


def logged_play_rollup(tables):
    actions = defaultdict(set)
    visit_counts = Counter()
    for game in get_finished_games(tables):
        visit_counts[game.engine, game.first_mark, "-" * 9] += 1
        for move in game.moves:
            actions[game.engine, move.mark, move.before].add(move.action)
            visit_counts[game.engine, OTHER[move.mark], move.after] += 1

    @cache
    def minimax(engine, mark, state):
        if get_outcome(state) != "open":
            return 10 * RESULT[get_outcome(state)], None
        cells = sorted(actions[engine, mark, state])
        options = [
            (minimax(engine, OTHER[mark], place_mark(state, cell, mark))[0], cell)
            for cell in cells
        ]
        return (max if mark == "O" else min)(options, key=lambda option: option[0])

    return [(*node, *minimax(*node), n_games) for node, n_games in visit_counts.items()]
