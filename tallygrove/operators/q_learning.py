"""Sequential Q-learning, where each game sees the updates from all of the player's earlier games.

Players are independent, so games and stored entries are hash-bucketed by player, and each task applies a bucket's
transitions in order. Hot players, with too many games for one task, are split into slices of consecutive games. The
result is still exact, for two reasons. First, an update only reads boards with one more mark, so the table can be
solved by backward induction from full boards. Second, once its targets are known, a slice transforms an entry as
``q -> decay * q + gain``, so all slices can run in parallel from zero and be composed afterwards.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallygrove.functions.boards import N_CELLS, count_marks
from tallygrove.operators.games import GAME_ORDER, filter_finished_games
from tallygrove.operators.ordered import with_row_number
from tallygrove.operators.skew import is_broadcastable, skew_join
from tallygrove.shipping import ship_package
from tallygrove.sources.scratch import materialize
from tallygrove.sources.tables import Q_VALUES

GAMES_PER_TASK = 500_000
ROWS_PER_BUCKET = 50_000
MIN_BUCKETS = 48

_ENTRY_KEYS = ["player_id", "mark", "state", "action"]
_ENTRY_SCHEMA = f"{Q_VALUES.schema}, n_updates bigint, slice bigint"


@dataclass(frozen=True)
class QLearningParams:
    """Learning rate ``alpha`` and discount factor ``gamma`` in ``Q += alpha * (reward + gamma * future - Q)``."""

    alpha: float = 0.1
    gamma: float = 0.9


def train_q_tables(
    games: DataFrame,
    q_values: DataFrame,
    params: QLearningParams = QLearningParams(),
    games_per_task: int = GAMES_PER_TASK,
) -> DataFrame:
    """Train each player's stored Q-table, keyed by the side to move and the board before the move.

    Returns every stored or visited entry with its final ``q`` and ``n_updates``, which includes the stored
    count if there is one. Large inputs are scanned more than once, so they should be read directly from files.
    """
    return _train(
        games, q_values, _UpdateRule(params, after_move=False), games_per_task
    )


def train_afterstate_tables(
    games: DataFrame,
    params: QLearningParams = QLearningParams(),
    games_per_task: int = GAMES_PER_TASK,
) -> DataFrame:
    """Train Q-tables from scratch, keyed by the board after each move to match the console game's format."""
    empty_q_values = Q_VALUES.empty(games.sparkSession)
    return _train(
        games, empty_q_values, _UpdateRule(params, after_move=True), games_per_task
    ).drop("mark")


@dataclass(frozen=True)
class _UpdateRule:
    rates: QLearningParams
    after_move: bool


def _train(
    games: DataFrame, q_values: DataFrame, rule: _UpdateRule, games_per_task: int
) -> DataFrame:
    games = filter_finished_games(games).selectExpr(
        "player_id", *GAME_ORDER, "first_mark", "cell_plies", "result", "0L AS slice"
    )
    n_updates_expr = (
        "n_updates" if "n_updates" in q_values.columns else "0L AS n_updates"
    )
    q_values = q_values.selectExpr(*_ENTRY_KEYS, "q", n_updates_expr, "0L AS slice")
    if is_broadcastable(games) and is_broadcastable(q_values):
        return _run_slices(games, q_values, rule, MIN_BUCKETS).drop("slice")

    game_counts = games.groupBy("player_id").agg(F.expr("count(*) AS n_games"))
    n_games, max_games = game_counts.selectExpr(
        "coalesce(sum(n_games), 0)", "coalesce(max(n_games), 0)"
    ).first()
    n_buckets = max(
        MIN_BUCKETS, math.ceil((n_games + q_values.count()) / ROWS_PER_BUCKET)
    )
    if max_games <= games_per_task:
        return _run_slices(games, q_values, rule, n_buckets).drop("slice")

    slice_counts = game_counts.selectExpr(
        "player_id", f"ceil(n_games / {games_per_task}) AS n_slices"
    )
    hot_players = materialize(slice_counts.filter("n_slices > 1"), "busy-players")

    def join_hot_players(how: str) -> tuple[DataFrame, DataFrame]:
        return skew_join(
            games, hot_players, ["player_id"], ["episode_id"], how
        ), q_values.join(hot_players, "player_id", how)

    unsliced_q = _run_slices(*join_hot_players("left_anti"), rule, n_buckets).drop(
        "slice"
    )
    return unsliced_q.unionByName(
        _train_sliced(
            *join_hot_players("left_semi"), hot_players, rule, games_per_task, n_buckets
        )
    )


def _train_sliced(
    games: DataFrame,
    q_values: DataFrame,
    hot_players: DataFrame,
    rule: _UpdateRule,
    games_per_task: int,
    n_buckets: int,
) -> DataFrame:
    """Train hot players' Q-tables by backward induction, from nine marks to zero, running slices in parallel."""
    numbered_games = with_row_number(games, ["player_id"], GAME_ORDER, "game_no")
    sliced = materialize(
        numbered_games.withColumn(
            "slice", F.expr(f"(game_no - 1) DIV {games_per_task}")
        ),
        "slices",
    )
    initial_values = q_values.withColumn("slice", F.expr("-1L"))

    def compose_gains(bucket_gains: pa.Table) -> pa.Table:
        return _chain_slices(bucket_gains, rule.rates.alpha)

    start_values = q_values.limit(0)
    solved_layers = []
    for n_marks in range(N_CELLS, -1, -1):
        gains = _run_slices(sliced, start_values, rule, n_buckets, n_marks).unionByName(
            initial_values
        )
        layer = _group_by_bucket(
            gains.filter(count_marks("state") == n_marks), _ENTRY_KEYS, n_buckets
        )
        solved_layers.append(
            materialize(layer.applyInArrow(compose_gains, _ENTRY_SCHEMA), "slice-ends")
        )
        start_values = start_values.unionByName(
            _forward_fill_start_values(solved_layers[-1], hot_players)
        )
    end_values = reduce(DataFrame.unionByName, solved_layers)
    return end_values.groupBy(*_ENTRY_KEYS).agg(
        F.expr("max_by(q, slice) AS q"), F.expr("sum(n_updates) AS n_updates")
    )


def _forward_fill_start_values(
    end_values: DataFrame, hot_players: DataFrame
) -> DataFrame:
    """Forward-fill each entry's end-of-slice value as the start value of later slices, until its next update."""
    next_update = (
        f"lead(slice) OVER (PARTITION BY {', '.join(_ENTRY_KEYS)} ORDER BY slice)"
    )
    start_values = (
        skew_join(end_values, hot_players, ["player_id"], ["state"])
        .withColumn("until", F.expr(f"coalesce({next_update}, n_slices - 1)"))
        .filter("slice < until")
        .selectExpr(
            *_ENTRY_KEYS,
            "q",
            "0L AS n_updates",
            "explode(sequence(slice + 1, until)) AS slice",
        )
    )
    return materialize(start_values, "slice-starts")


def _run_slices(
    games: DataFrame,
    start_values: DataFrame,
    rule: _UpdateRule,
    n_buckets: int,
    min_marks: int = 0,
) -> DataFrame:
    """Compute each player's Q-table after each slice, updating only boards with at least ``min_marks`` marks."""

    def train_bucket(
        key: tuple[pa.Scalar, ...], bucket_games: pa.Table, bucket_q_values: pa.Table
    ) -> pa.Table:
        table = _apply_games(bucket_games, bucket_q_values, rule, min_marks)
        return table.append_column("slice", pa.repeat(key[1], len(table)))

    ship_package(games.sparkSession)
    left, right = (
        _group_by_bucket(df, ["player_id"], n_buckets, "slice")
        for df in (games, start_values)
    )
    return left.cogroup(right).applyInArrow(train_bucket, _ENTRY_SCHEMA)


def _group_by_bucket(
    df: DataFrame, keys: list[str], n_buckets: int, *extra_keys: str
) -> GroupedData:
    return df.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(n_buckets))).groupBy(
        "bucket", *extra_keys
    )


def _apply_games(
    games: pa.Table, start_values: pa.Table, rule: _UpdateRule, min_marks: int
) -> pa.Table:
    """Apply the games' Q-learning updates to ``start_values`` in order.

    Entry ids are flat indices over (player, side, board, action), so the actions of a position are contiguous.
    """
    games = games.sort_by([(name, "ascending") for name in ("player_id", *GAME_ORDER)])
    players = np.union1d(
        games["player_id"].to_numpy(), start_values["player_id"].to_numpy()
    )
    weights = 3 ** np.arange(N_CELLS)
    cells = np.array([b"-", b"X", b"O"])[np.arange(3**N_CELLS)[:, None] // weights % 3]
    states = pa.array(cells.view(f"S{N_CELLS}").ravel(), pa.string())
    shape = (len(players), 2, len(states), N_CELLS)

    # One row per game and one column per move.
    plies = (
        pc.list_flatten(games["cell_plies"])
        .fill_null(N_CELLS + 1)
        .to_numpy()
        .reshape(-1, N_CELLS)
    )
    move_idx = np.arange(N_CELLS)
    n_moves = (plies <= N_CELLS).sum(axis=1, keepdims=True)
    action = plies.argsort(axis=1)
    side = (_is_o(games["first_mark"])[:, None] + move_idx) % 2
    board_delta = (1 + side) * weights[action]
    board = board_delta.cumsum(axis=1)
    position = (0, board) if rule.after_move else (side, board - board_delta)
    player_idx = np.searchsorted(players, games["player_id"].to_numpy())[:, None]
    entry_ids = np.ravel_multi_index((player_idx, *position, action), shape)
    next_position = np.where(
        move_idx + 1 < n_moves, np.roll(entry_ids - action, -1, axis=1), -N_CELLS
    )
    update_mask = (move_idx < n_moves) & (move_idx + rule.after_move >= min_marks)

    start_coords = (
        np.searchsorted(players, start_values["player_id"].to_numpy()),
        _is_o(start_values["mark"]),
        pc.index_in(start_values["state"], states).to_numpy(),
        start_values["action"].to_numpy(),
    )
    unique_ids, inverse = np.unique(
        np.append(np.ravel_multi_index(start_coords, shape), entry_ids[update_mask]),
        return_inverse=True,
    )
    start_indices, update_indices = np.split(inverse, [len(start_values)])
    q = np.full(len(unique_ids), -np.inf)
    q[start_indices] = start_values["q"].to_numpy()
    next_bounds = (
        np.searchsorted(unique_ids, next_position[update_mask] + offset)
        for offset in (0, N_CELLS)
    )
    q = _apply_sequential_updates(
        q,
        update_indices,
        games["result"].to_numpy().repeat(update_mask.sum(axis=1)),
        *next_bounds,
        rule.rates,
    )
    n_updates = np.bincount(update_indices, minlength=len(unique_ids))
    n_updates[start_indices] += start_values["n_updates"].to_numpy()

    player_idx, side, board, action = np.unravel_index(unique_ids, shape)
    return pa.table(
        {
            "player_id": players[player_idx],
            "mark": pa.array(["X", "O"]).take(side),
            "state": states.take(board),
            "action": action.astype(np.int32),
            "q": pa.array(q, pa.float64()),
            "n_updates": n_updates,
        }
    )


def _is_o(marks: pa.ChunkedArray) -> np.ndarray:
    return pc.equal(marks, "O").cast(pa.int64()).to_numpy()


def _apply_sequential_updates(
    initial_q: np.ndarray,
    indices: np.ndarray,
    rewards: np.ndarray,
    next_starts: np.ndarray,
    next_ends: np.ndarray,
    params: QLearningParams,
) -> list[float]:
    """Apply updates in order, using ``max(q[start:end])`` as the next-state value. Missing entries are ``-inf``."""
    q = initial_q.tolist()
    alpha = params.alpha
    gamma = params.gamma
    missing = -math.inf
    for idx, target, start, end in zip(
        indices.data, rewards.data, next_starts.data, next_ends.data
    ):
        if start < end and (max_next_q := max(q[start:end])) > missing:
            target += gamma * max_next_q
        old_q = q[idx]
        q[idx] = old_q + alpha * (target - old_q) if old_q > missing else alpha * target
    return q


def _chain_slices(gains: pa.Table, alpha: float) -> pa.Table:
    """Compose per-slice gains, each computed from zero, into each entry's end-of-slice Q-values."""
    sorted_gains = gains.drop_columns("bucket").sort_by("slice")
    latest_q: dict[tuple, float] = {}
    end_values = []
    for gain, n_updates, *key_parts in zip(
        *(
            sorted_gains[name].to_numpy().tolist()
            for name in ("q", "n_updates", *_ENTRY_KEYS)
        )
    ):
        key = tuple(key_parts)
        latest_q[key] = latest_q.get(key, 0.0) * (1 - alpha) ** n_updates + gain
        end_values.append(latest_q[key])
    return sorted_gains.drop_columns("q").append_column(
        "q", pa.array(end_values, pa.float64())
    )
