"""DuckDB SQL equivalents of the queries in :mod:`tallygrove.queries.boards`."""

from tallygrove.queries.game_logs_sql import OUTCOME_OF_STATE

_WITH_STATES = f"""
WITH flattened AS (
    SELECT *, CASE WHEN list_count(grid) = len(grid) AND len(flatten(grid)) = 9
                        AND len(list_filter(flatten(grid), lambda cell: cell IN ('X', 'O', '-', ' '))) = 9
                   THEN replace(array_to_string(flatten(grid), ''), ' ', '-') END AS state_after
    FROM boards
), labelled AS (
    SELECT board_id, player_id, to_move AS mark, state_after AS state,
           coalesce({OUTCOME_OF_STATE}, 'invalid') AS outcome
    FROM flattened
)"""

BOARD_STATES = f"{_WITH_STATES} SELECT board_id, state, outcome FROM labelled"

CANDIDATE_ACTIONS = f"""{_WITH_STATES}, options AS (
    SELECT board_id, cell::INT AS action, mark, left(state, cell) || mark || substr(state, cell + 2) AS state_after
    FROM (SELECT *, unnest(range(9)) AS cell FROM labelled WHERE outcome = 'open' AND mark IN ('X', 'O'))
    WHERE substr(state, cell + 1, 1) = '-'
)
SELECT board_id, action, mark, state_after AS next_state, {OUTCOME_OF_STATE} AS next_outcome FROM options
"""

STATE_MAX_Q = f"""{_WITH_STATES}
SELECT board_id, count(q)::INT AS n_stored, coalesce(max(q), 0) AS max_q
FROM labelled LEFT JOIN q_values USING (player_id, mark, state)
WHERE outcome != 'invalid' AND mark IN ('X', 'O') GROUP BY board_id
"""
