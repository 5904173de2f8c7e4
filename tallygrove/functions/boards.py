"""Column expressions for tic-tac-toe boards.

A *state* is nine characters in row-major order: ``X`` (the player), ``O`` (the computer) or ``-`` (empty). A
*cell* or *action* is ``3 * row + column``. A *ply* is the 1-based index of an accepted move. Arguments are
column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOARD_SIZE = 3
N_CELLS = BOARD_SIZE * BOARD_SIZE
CELLS = range(N_CELLS)
WINNING_LINES = (
    *(CELLS[row * BOARD_SIZE : (row + 1) * BOARD_SIZE] for row in range(BOARD_SIZE)),
    *(CELLS[column::BOARD_SIZE] for column in range(BOARD_SIZE)),
    CELLS[:: BOARD_SIZE + 1],
    CELLS[BOARD_SIZE - 1 : -1 : BOARD_SIZE - 1],
)

# Minimax value of a win for O. A win for X scores -WIN_SCORE and a draw scores 0.
WIN_SCORE = 10


def grid_to_state(grid: str) -> Column:
    """Flatten a grid of any shape to a state, or null unless it has nine cells of ``X``, ``O``, ``-`` or a space."""
    cells = f"flatten({grid})"
    is_valid = f"size({cells}) = {N_CELLS} AND size(array_except({cells}, array('X', 'O', '-', ' '))) = 0"
    return F.expr(f"if({is_valid}, replace(array_join({cells}, ''), ' ', '-'), NULL)")


def state_outcome(state: str) -> Column:
    """Return the winner (checking ``O`` before ``X``), otherwise ``draw`` or ``open``. A null state is ``invalid``."""
    return F.expr(f"""CASE WHEN {state} IS NULL THEN 'invalid'
                 WHEN {state} RLIKE '{_winning_line_pattern("O")}' THEN 'O'
                 WHEN {state} RLIKE '{_winning_line_pattern("X")}' THEN 'X'
                 WHEN contains({state}, '-') THEN 'open'
                 ELSE 'draw' END""")


def empty_cells(state: str) -> Column:
    """Return the indices of the empty cells in ascending order."""
    cells = ", ".join(
        f"if(substr({state}, {cell + 1}, 1) = '-', {cell}, -1)" for cell in CELLS
    )
    return F.expr(f"array_remove(array({cells}), -1)")


def place_mark(state: str, cell: str, mark: str) -> Column:
    """Return the state with ``mark`` placed in ``cell``."""
    return F.expr(f"overlay({state} PLACING {mark} FROM {cell} + 1)")


def count_marks(state: str) -> Column:
    return F.expr(f"length(replace({state}, '-'))")


def opponent_mark(mark: str) -> Column:
    return F.expr(f"if({mark} = 'O', 'X', 'O')")


def mark_for_ply(first_mark: str, ply: str) -> Column:
    """Return the mark of the side that makes move number ``ply``."""
    return F.expr(_mark_for_ply_sql(first_mark, ply))


def state_at_ply(cell_plies: str, first_mark: str, ply: str) -> Column:
    """Reconstruct the state after ``ply`` moves, given the ply at which each cell is filled."""
    fill_plies = [f"get({cell_plies}, {cell})" for cell in CELLS]
    marks = ", ".join(
        f"if({p} <= {ply}, {_mark_for_ply_sql(first_mark, p)}, '-')" for p in fill_plies
    )
    return F.expr(f"concat({marks})")


def outcome_to_result(outcome: str) -> Column:
    """Score the outcome for the computer: 1 if O won, -1 if X won, 0 for a draw and null for an unfinished game."""
    return F.expr(
        f"CASE {outcome} WHEN 'O' THEN 1 WHEN 'X' THEN -1 WHEN 'draw' THEN 0 END"
    )


def _mark_for_ply_sql(first_mark: str, ply: str) -> str:
    return f"if((({ply}) & 1 = 1) = ({first_mark} = 'O'), 'O', 'X')"


def _winning_line_pattern(mark: str) -> str:
    line_patterns = (
        "".join(mark if cell in line else "." for cell in CELLS)
        for line in WINNING_LINES
    )
    return f"^(?:{'|'.join(line_patterns)})"
