"""Reference implementations of the learning queries, using sequential updates and ``json`` to parse player files."""

import json
from collections import Counter, defaultdict
from copy import deepcopy
from datetime import timedelta
from statistics import fmean

from tests.brute_force.games import (
    OTHER,
    RESULT,
    replay_games,
    get_finished_games,
    get_free_cells,
    grouped,
    next_state,
)

NOT_JSON = object()


def parse_json(text):
    def reject_constant(name):
        raise ValueError(name)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return NOT_JSON


def get_machine_visits(tables):
    return [
        (game, move.after)
        for game in get_finished_games(tables)
        for move in game.moves
        if move.mark == "O"
    ]


def state_value_mean(tables):
    for state, visits in grouped(
        get_machine_visits(tables), lambda visit: visit[1]
    ).items():
        yield state, fmean(RESULT[game.outcome] for game, _ in visits), len(visits)


def load_state_values(tables):
    return {
        (row["player_id"], row["state"]): (row["value"], row["visits"])
        for row in tables["state_values"]
    }


def state_value_history(tables):
    state_values = load_state_values(tables)
    for game, state in get_machine_visits(tables):
        value, visits = state_values.get((game.player, state), (0.0, 0))
        state_values[game.player, state] = (value * visits + RESULT[game.outcome]) / (
            visits + 1
        ), visits + 1
        yield game.id, state, game.player, RESULT[game.outcome], *state_values[
            game.player, state
        ]


def state_value_learning_run(tables):
    stored = load_state_values(tables)
    state_values = {key: (*entry, "kept") for key, entry in stored.items()}
    for _, state, player, _, *entry in state_value_history(tables):
        state_values[player, state] = *entry, (
            "updated" if (player, state) in stored else "inserted"
        )
    return [(*key, *entry) for key, entry in state_values.items()]


def state_value_pool(tables):
    for state, rows in grouped(
        tables["state_values"], lambda row: row["state"]
    ).items():
        visits = [row["visits"] for row in rows]
        yield state, len(rows), fmean([row["value"] for row in rows], visits), sum(
            visits
        )


def load_q_table(tables):
    q_table = defaultdict(dict)
    for row in tables["q_values"]:
        q_table[row["player_id"], row["mark"], row["state"]][row["action"]] = row["q"]
    return q_table


def iter_transitions(games, get_owner=lambda game: game.player):
    for game in games:
        for move in game.moves:
            next_key = get_owner(game), OTHER[move.mark], next_state(move)
            yield (get_owner(game), move.mark, move.before), move.action, RESULT[
                game.outcome
            ], next_key


def train(q_table, transitions, target_table, alpha=0.1, gamma=0.9):
    """Update ``q_table`` for each transition using next-state values from ``target_table``, and return its entries."""
    update_counts = Counter()
    for state_key, action, reward, next_key in transitions:
        target = reward + gamma * (
            max(target_table[next_key].values()) if target_table[next_key] else 0
        )
        q_table[state_key][action] = (1 - alpha) * q_table[state_key].get(
            action, 0.0
        ) + alpha * target
        update_counts[state_key, action] += 1
    return [
        (*state_key, a, q, update_counts[state_key, a])
        for state_key, q_values in q_table.items()
        for a, q in q_values.items()
    ]


def q_learning_run(tables, **rates):
    q_table = load_q_table(tables)
    return train(
        q_table, iter_transitions(get_finished_games(tables)), q_table, **rates
    )


def q_batch_update(tables, **rates):
    return train(
        load_q_table(tables),
        iter_transitions(get_finished_games(tables)),
        load_q_table(tables),
        **rates,
    )


def q_learning_after_states(tables):
    transitions = [
        (
            (game.player, move.after),
            move.action,
            RESULT[game.outcome],
            (game.player, next_move and next_move.after),
        )
        for game in get_finished_games(tables)
        for move, next_move in zip(game.moves, [*game.moves[1:], None])
    ]
    q_table = defaultdict(dict)
    return train(q_table, transitions, q_table)


def q_weekly_batches(tables):
    q_table = defaultdict(dict)
    games_by_week = grouped(
        get_finished_games(tables),
        lambda g: g.ended_at.date() - timedelta(g.ended_at.weekday()),
    )
    for week, games in games_by_week.items():
        for _, *entry in train(
            q_table, iter_transitions(games, lambda game: None), deepcopy(q_table)
        ):
            yield week, *entry


def q_fixed_point(tables):
    q_table = defaultdict(dict)
    by_state_action = grouped(
        iter_transitions(get_finished_games(tables), lambda game: None),
        lambda transition: transition[:2],
    )
    for (state_key, action), transitions in sorted(
        by_state_action.items(), key=lambda item: item[0][0][2].count("-")
    ):
        q = fmean(
            reward + 0.9 * max(q_table[next_key].values(), default=0)
            for _, _, reward, next_key in transitions
        )
        q_table[state_key][action] = q
        yield *state_key[1:], action, len(transitions), q


def choose_greedy_action(q_values, state):
    return max(
        ((cell, q_values.get(cell, 0.0)) for cell in get_free_cells(state)),
        key=lambda option: option[1],
    )


def policy_agreement(tables):
    q_table = load_q_table(tables)
    for player, games in grouped(
        replay_games(tables), lambda game: game.player
    ).items():
        moves = [move for game in games for move in game.moves if move.mark == "O"]
        n_agreed, regrets = 0, []
        for move in moves:
            if q_values := q_table[player, "O", move.before]:
                action, q = choose_greedy_action(q_values, move.before)
                n_agreed += action == move.action
                regrets.append(q - q_values.get(move.action, 0.0))
        if moves:
            yield player, len(moves), len(regrets), n_agreed, (
                fmean(regrets) if regrets else None
            )


def get_latest_files(tables, kind):
    files = sorted(
        tables["saved_files"], key=lambda row: (row["saved_at"], row["file_id"])
    )
    return {
        row["player_id"]: (row["file_id"], parse_json(row["body"]))
        for row in files
        if row["kind"] == kind
    }


def value_file_import(tables):
    for player, (file_id, document) in get_latest_files(tables, "values").items():
        for state, entry in document.items() if isinstance(document, dict) else []:
            value, count = (
                (entry.get("value"), entry.get("count"))
                if isinstance(entry, dict)
                else (None, None)
            )
            if (
                type(value) in (int, float)
                and type(count) is int
                and -(2**63) <= count < 2**63
            ):
                yield player, state, float(value), count, file_id


def history_append(tables):
    histories = defaultdict(list)
    for player, (_, document) in get_latest_files(tables, "history").items():
        for item in document if isinstance(document, list) else []:
            histories[player].append((item if isinstance(item, str) else None, None))
    for game in get_finished_games(tables):
        histories[game.player].append((game.pattern, game.id))
    return [
        (player, seq, *item)
        for player, items in histories.items()
        for seq, item in enumerate(items, 1)
    ]
