"""Reference implementations of the board queries, evaluating one submitted board at a time."""

from tests.brute_force.games import (
    RESULT,
    get_finished_games,
    get_free_cells,
    get_outcome,
    place_mark,
    solve,
)
from tests.brute_force.learning import (
    choose_greedy_action,
    load_q_table,
    load_state_values,
)


def encode_grid(grid):
    if grid is None or None in grid:
        return None
    cells = [cell for row in grid for cell in row]
    is_valid = len(cells) == 9 and set(cells) <= {"X", "O", "-", " "}
    return "".join(cells).replace(" ", "-") if is_valid else None


def iter_valid_boards(tables, marks=("X", "O")):
    for board in tables["boards"]:
        if (state := encode_grid(board["grid"])) and board["to_move"] in marks:
            yield board["board_id"], board["player_id"], board["to_move"], state


def board_states(tables):
    for board in tables["boards"]:
        state = encode_grid(board["grid"])
        yield board["board_id"], state, get_outcome(state) if state else "invalid"


def candidate_actions(tables):
    for board_id, _, mark, state in iter_valid_boards(tables):
        for cell in get_free_cells(state) if get_outcome(state) == "open" else []:
            yield board_id, cell, mark, place_mark(state, cell, mark), get_outcome(
                place_mark(state, cell, mark)
            )


def minimax_best_move(tables):
    for board_id, _, mark, state in iter_valid_boards(tables):
        value, best_cells = solve(state, mark)
        yield board_id, value, min(best_cells, default=None), len(best_cells)


def blend_scores(tables):
    values = {
        (row["player_id"], row["state"]): row["value"] for row in tables["state_values"]
    }
    for board_id, player, _, state in iter_valid_boards(tables, ["O"]):
        for cell in get_free_cells(state) if get_outcome(state) == "open" else []:
            base = solve(place_mark(state, cell, "O"), "X")[0]
            learned = values.get((player, place_mark(state, cell, "O")), 0.0)
            yield board_id, state, cell, base, learned, base + 2 * learned


def move_advice_run(tables):
    advice = {
        board_id: (board_id, state, None, None, None, None)
        for board_id, _, _, state in iter_valid_boards(tables, ["O"])
    }
    for row in sorted(blend_scores(tables), key=lambda row: (row[5], -row[2])):
        advice[row[0]] = row
    return advice.values()


def advice_backtest(tables):
    state_values = load_state_values(tables)
    for game in get_finished_games(tables):
        machine_moves = [move for move in game.moves if move.mark == "O"]
        for move in machine_moves:
            next_states = {
                cell: place_mark(move.before, cell, "O")
                for cell in get_free_cells(move.before)
            }
            scores = {
                cell: solve(s, "X")[0]
                + 2 * state_values.get((game.player, s), (0.0, 0))[0]
                for cell, s in next_states.items()
            }
            best_score = max(scores.values())
            advised_cell = min(
                cell for cell, score in scores.items() if score >= best_score - 1e-9
            )
            yield game.id, move.ply, game.player, move.action, advised_cell, best_score, best_score - scores[
                move.action
            ]
        for move in machine_moves:
            value, visits = state_values.get((game.player, move.after), (0.0, 0))
            state_values[game.player, move.after] = (
                value * visits + RESULT[game.outcome]
            ) / (visits + 1), visits + 1


def state_max_q(tables):
    q_table = load_q_table(tables)
    for board_id, *state_key in iter_valid_boards(tables):
        q_values = q_table[tuple(state_key)]
        yield board_id, len(q_values), max(q_values.values(), default=0.0)


def greedy_policy(tables):
    """Yield the expected rows without the last column, which is random for boards missing from the Q-table."""
    q_table = load_q_table(tables)
    for board_id, player, mark, state in iter_valid_boards(tables, ["O"]):
        if get_outcome(state) == "open":
            q_values = q_table[player, mark, state]
            yield board_id, bool(q_values), *(
                choose_greedy_action(q_values, state) if q_values else (None, None)
            )
