"""Minimax evaluation of three-in-a-row boards using a precomputed lookup table.

There are always 2 * 3^9 = 39,366 positions, about a megabyte. The table is built once from the game rules and
broadcast, which avoids a game tree search per row.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrove.functions.boards import WINNING_LINES, N_CELLS, WIN_SCORE
from tallygrove.operators.games import get_accepted_moves


def with_best_play(
    df: DataFrame, state_col: str = "state", to_move_col: str = "to_move"
) -> DataFrame:
    """Add minimax evaluation columns, dropping rows that don't match a position.

    ``value`` is 10 if O wins, -10 if X wins and 0 for a draw, regardless of depth. ``move_values`` holds the
    value after a move on each cell, or null for an illegal move. ``best_action`` is the lowest cell that preserves
    the value, and ``n_best`` counts such cells.
    """
    positions = df.sparkSession.createDataFrame(_build_position_table())
    lookup = positions.withColumnsRenamed({"state": state_col, "to_move": to_move_col})
    return df.join(F.broadcast(lookup), [state_col, to_move_col])


def find_blunders(games: DataFrame) -> DataFrame:
    """Return the moves that changed their game's minimax value, each with an optimal alternative."""
    moves = get_accepted_moves(games).select(
        "episode_id", "ply", "mark", "action", "state_before"
    )
    return (
        with_best_play(moves, "state_before", "mark")
        .selectExpr(
            "episode_id",
            "ply",
            "mark",
            "action",
            "value AS value_before",
            "move_values[action] AS value_after",
            "best_action",
        )
        .filter("value_before != value_after")
    )


@cache
def _build_position_table() -> pa.Table:
    """Evaluate every board for each side to move. Board indices encode the cells in base 3: 0 empty, 1 X, 2 O."""
    place_values = 3 ** np.arange(N_CELLS)
    board_index = np.arange(3**N_CELLS)[:, None]
    boards = board_index // place_values % 3
    x_won, o_won = (
        (boards[:, np.array(WINNING_LINES)] == digit).all(axis=2).any(axis=1)
        for digit in (1, 2)
    )
    terminal_value = np.select([o_won, x_won], [WIN_SCORE, -WIN_SCORE], 0)
    is_legal = (boards == 0) & ~(x_won | o_won)[:, None]
    is_terminal = ~is_legal.any(axis=1)

    # Axis 0 is the side to move: X (minimising), then O. Each iteration propagates values back one ply.
    sign = np.array([-1, 1])[:, None]
    next_index = [
        np.where(is_legal, board_index + digit * place_values, 0) for digit in (1, 2)
    ]
    value = np.stack([terminal_value, terminal_value])
    for _ in range(N_CELLS):
        move_values = np.stack([value[1][next_index[0]], value[0][next_index[1]]])
        payoff = np.where(is_legal, sign[:, :, None] * move_values, -WIN_SCORE - 1)
        value = np.where(is_terminal, terminal_value, sign * payoff.max(axis=2))

    is_best = is_legal & (move_values == value[:, :, None])
    states = np.array(list("-XO"))[boards].view(f"U{N_CELLS}").ravel()
    flat_moves = pa.array(
        move_values.ravel(), pa.int32(), mask=np.tile(~is_legal.ravel(), 2)
    )
    return pa.table(
        {
            "state": np.tile(states, 2),
            "to_move": np.repeat(["X", "O"], len(states)),
            "value": pa.array(value.ravel(), pa.int32()),
            "best_action": pa.array(
                is_best.argmax(axis=2).ravel(), pa.int32(), mask=np.tile(is_terminal, 2)
            ),
            "n_best": pa.array(is_best.sum(axis=2).ravel(), pa.int32()),
            "move_values": pa.ListArray.from_arrays(
                np.arange(0, len(flat_moves) + 1, N_CELLS), flat_moves
            ),
        }
    )
