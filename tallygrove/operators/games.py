"""Reconstruct three-in-a-row games from a click log.

A click is accepted if its cell is on the board and empty and the game isn't over. Only the first click on each
cell can matter, so a game of any length reduces to nine minima. This aggregation supports map-side combining and
is unaffected by duplicate or out-of-order rows, so it is also the only state a streaming query needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrove.functions.boards import (
    CELLS,
    WINNING_LINES,
    N_CELLS,
    mark_for_ply,
    outcome_to_result,
    state_at_ply,
)
from tallygrove.functions.evaluation import prevent_filter_pushdown
from tallygrove.operators.skew import SOURCE_TASK, materialize_unless_small, skew_join

# Games are ordered by end time for learning and running counts.
GAME_ORDER = ("ended_at", "episode_id")

# The game columns required for learning.
GAME_COLUMNS = [
    "episode_id",
    "player_id",
    "ended_at",
    "first_mark",
    "cell_plies",
    "n_plies",
    "outcome",
]

# Sentinel seq and rank values for unclicked cells.
_MAX_SEQ = 2**63 - 1
_SENTINEL_RANK = N_CELLS + 1


def replay_games(clicks: DataFrame, *first_row_cols: str) -> DataFrame:
    """Aggregate a batch or stream of clicks into one row per game.

    ``player_id``, ``first_mark``, ``started_at`` and the columns in ``first_row_cols`` come from the game's
    lowest-``seq`` row. The replay computes ``n_plies``, ``final_state``, ``outcome`` (``X``, ``O``, ``draw`` or ``open``)
    and, for a finished game, ``end_seq`` and ``ended_at``. For each cell, ``cell_seqs`` holds the ``seq`` of its first
    click and ``cell_plies`` the number of the move that filled it, or null.
    """
    ranked = _with_ranks(_aggregate_first_clicks(clicks, first_row_cols))
    draw_or_open = F.expr(f"if(n_cells = {N_CELLS}, 'draw', 'open')")
    outcome = F.when(
        F.expr(f"line_rank < {_SENTINEL_RANK}"), mark_for_ply("first_mark", "line_rank")
    ).otherwise(draw_or_open)
    with_outcome = ranked.withColumns(
        {"n_plies": F.least("line_rank", "n_cells"), "outcome": outcome}
    )
    games = prevent_filter_pushdown(with_outcome, "n_plies", "outcome").selectExpr(
        "*",
        f"array({_expand_cell_template('seq_#')}) AS cell_seqs",
        f"array({_expand_cell_template('if(rank_# <= n_plies, rank_#, NULL)')}) AS cell_plies",
    )
    last_cell = (
        "if(outcome = 'open', NULL, int(array_position(cell_plies, n_plies)) - 1)"
    )
    return games.select(
        "episode_id",
        "player_id",
        "first_mark",
        "n_plies",
        state_at_ply("cell_plies", "first_mark", "n_plies").alias("final_state"),
        "outcome",
        "started_at",
        F.expr(f"get(cell_times, {last_cell}) AS ended_at"),
        F.expr(f"get(cell_seqs, {last_cell}) AS end_seq"),
        "cell_seqs",
        "cell_plies",
        *first_row_cols,
    )


def replay_games_with_engine(clicks: DataFrame) -> DataFrame:
    """Run :func:`replay_games` and add the ``engine`` from each game's lowest-``seq`` row.

    A string aggregate would force a sort-based aggregation of the whole log, so aggregate the name's hash instead.
    """
    hashed = clicks.withColumn("engine_hash", F.xxhash64("engine"))
    engine_lookup = materialize_unless_small(
        hashed.select("engine_hash", "engine").distinct(), "engines"
    )
    games = replay_games(hashed, "engine_hash")
    return skew_join(
        games, engine_lookup, ["engine_hash"], ["episode_id"], "left"
    ).drop("engine_hash")


def filter_finished_games(games: DataFrame) -> DataFrame:
    """Return won and drawn games, with their ``result`` from the machine's perspective."""
    return games.filter("outcome != 'open'").withColumn(
        "result", outcome_to_result("outcome")
    )


def get_accepted_moves(games: DataFrame) -> DataFrame:
    """Return one row per accepted move, with its game's columns.

    Adds ``ply``, ``mark``, ``action``, ``state_before``, ``state_after`` and the ``status`` after the move.
    """
    moves = games.selectExpr(
        "*", "posexplode_outer(cell_plies) AS (action, ply)"
    ).filter("ply IS NOT NULL")
    return moves.withColumns(
        {
            "mark": mark_for_ply("first_mark", "ply"),
            "state_before": state_at_ply("cell_plies", "first_mark", "ply - 1"),
            "state_after": state_at_ply("cell_plies", "first_mark", "ply"),
            "status": F.expr("if(ply = n_plies, outcome, 'open')"),
        }
    )


def build_transitions(games: DataFrame) -> DataFrame:
    """Convert the moves of finished games to reinforcement learning transitions.

    Adds ``state``, ``next_state`` (null on the last move) and ``reward``, the game's result on every step.
    """
    return get_accepted_moves(filter_finished_games(games)).selectExpr(
        "*",
        "state_before AS state",
        "result AS reward",
        "if(ply < n_plies, state_after, NULL) AS next_state",
    )


def get_rejected_clicks(clicks: DataFrame, games: DataFrame) -> DataFrame:
    """Return distinct rejected clicks. ``verdict`` is the first match of ``after_end``, ``bad_cell`` and ``taken``."""
    verdict = f"""CASE WHEN seq > end_seq THEN 'after_end'
                       WHEN cell IS NULL OR cell < 0 OR cell >= {N_CELLS} THEN 'bad_cell'
                       WHEN seq > get(cell_seqs, cell) THEN 'taken' END AS verdict"""
    game_seqs = games.select("episode_id", "end_seq", "cell_seqs")
    return (
        skew_join(
            clicks.select("episode_id", "seq", "cell"),
            game_seqs,
            ["episode_id"],
            ["seq", SOURCE_TASK],
        )
        .selectExpr("episode_id", "seq", "cell", verdict)
        .filter("verdict IS NOT NULL")
        .distinct()
    )


def cell_for_ply(ply: str | int) -> Column:
    """Return the cell played at ``ply`` in a :func:`replay_games` row, or null if the game is shorter."""
    return F.expr(
        f"if({ply} <= n_plies, int(array_position(cell_plies, {ply})) - 1, NULL)"
    )


def player_pattern() -> Column:
    """Return the cells X played in a :func:`replay_games` row, comma-separated in move order."""
    plies = (f"{ply} + int(first_mark = 'O')" for ply in range(1, N_CELLS + 1, 2))
    return F.concat_ws(",", *(cell_for_ply(ply) for ply in plies))


def _aggregate_first_clicks(
    clicks: DataFrame, first_row_cols: Sequence[str]
) -> DataFrame:
    """Aggregate each game's first-row attributes and the first click on each cell (``seq_0`` to ``seq_8``)."""
    return clicks.groupBy("episode_id").agg(
        F.expr("min_by(player_id, seq) AS player_id"),
        F.expr("if(min_by(first_mark <=> 'O', seq), 'O', 'X') AS first_mark"),
        F.expr("min_by(played_at, seq) AS started_at"),
        *(F.min_by(name, "seq").alias(name) for name in first_row_cols),
        F.expr(
            f"array({_expand_cell_template('min_by(played_at, if(cell = #, seq, NULL))')}) AS cell_times"
        ),
        *(F.expr(f"min(if(cell = {cell}, seq, NULL)) AS seq_{cell}") for cell in CELLS),
    )


def _with_ranks(first_clicks: DataFrame) -> DataFrame:
    """Add each cell's rank in click order, the clicked cell count ``n_cells``, and the first rank to complete a line.

    Until the game ends, the cell of rank n is move n, so a line belongs to one side if its ranks have the same parity.
    """
    line_ranks = []
    for line in WINNING_LINES:
        ranks = [f"rank_{cell}" for cell in line]
        same_parity = f"({' & '.join(ranks)}) & 1 = ({' | '.join(ranks)}) & 1"
        line_ranks.append(
            f"if({same_parity}, greatest({', '.join(ranks)}), {_SENTINEL_RANK})"
        )

    sort_keys = _expand_cell_template(f"coalesce(seq_#, {_MAX_SEQ})")
    clicked_ranks = _expand_cell_template(f"if(rank_# = {_SENTINEL_RANK}, 0, rank_#)")
    cell_ranks = (
        f"coalesce(int(array_position(in_order, seq_{cell})), {_SENTINEL_RANK}) AS rank_{cell}"
        for cell in CELLS
    )
    return (
        first_clicks.selectExpr("*", f"sort_array(array({sort_keys})) AS in_order")
        .selectExpr("*", *cell_ranks)
        .selectExpr(
            "*",
            f"greatest({clicked_ranks}) AS n_cells",
            f"least({', '.join(line_ranks)}) AS line_rank",
        )
    )


def _expand_cell_template(template: str) -> str:
    """Expand a SQL template into a comma-separated list, replacing ``#`` with each cell index."""
    return ", ".join(template.replace("#", str(cell)) for cell in CELLS)
