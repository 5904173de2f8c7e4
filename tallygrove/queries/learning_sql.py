"""DuckDB SQL equivalents of the queries in :mod:`tallygrove.queries.learning`."""

from tallygrove.queries.game_logs_sql import WITH_GAMES

_WITH_VISITS = f"""{WITH_GAMES}, reached AS (
    SELECT episode_id, ended_at, player_id, state_after AS state, result FROM steps WHERE mark = 'O'
)"""

STATE_VALUE_MEAN = f"{_WITH_VISITS} SELECT state, avg(result) AS value, count(*) AS visits FROM reached GROUP BY state"

STATE_VALUE_LEARNING_RUN = f"""{_WITH_VISITS}, evidence AS (
    SELECT player_id, state, sum(result) AS total, count(*) AS n FROM reached GROUP BY player_id, state
)
SELECT player_id, state, coalesce((s.value * s.visits + total) / (s.visits + n), total / n, s.value) AS value,
       coalesce(s.visits + n, n, s.visits) AS visits,
       CASE WHEN n IS NULL THEN 'kept' WHEN s.visits IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM state_values s FULL JOIN evidence USING (player_id, state)
"""

STATE_VALUE_HISTORY = f"""{_WITH_VISITS}, totals AS (
    SELECT episode_id, state, player_id, result, coalesce(value * visits, 0) + sum(result) OVER so_far AS total,
           coalesce(visits, 0) + count(*) OVER so_far AS n
    FROM reached LEFT JOIN state_values USING (player_id, state)
    WINDOW so_far AS (PARTITION BY player_id, state ORDER BY ended_at, episode_id)
)
SELECT episode_id, state, player_id, result, total / n AS value, n AS visits FROM totals
"""

STATE_VALUE_POOL = """
SELECT state, count(*) AS n_players, sum(s.value * s.visits) / sum(s.visits) AS value, sum(s.visits)::BIGINT AS visits
FROM state_values s GROUP BY state
"""

Q_BATCH_UPDATE = f"""{WITH_GAMES}, futures AS (
    SELECT player_id, translate(s.mark, 'XO', 'OX') AS mark, state AS next_state, max(q) AS future
    FROM q_values s GROUP BY ALL
), updates AS (
    SELECT player_id, mark, state_before AS state, action,
           list(result + 0.9 * coalesce(future, 0) ORDER BY ended_at, episode_id) AS targets
    FROM steps LEFT JOIN futures USING (player_id, mark, next_state) GROUP BY ALL
)
SELECT player_id, mark, state, action,
       list_reduce(list_prepend(coalesce(s.q, 0), targets), lambda last, target: last + 0.1 * (target - last)) AS q,
       coalesce(len(targets), 0) AS n_updates
FROM q_values s FULL JOIN updates USING (player_id, mark, state, action)
"""

POLICY_AGREEMENT = f"""{WITH_GAMES}, machine_moves AS (
    SELECT player_id, mark, state_before AS state, action AS played
    FROM plays JOIN games USING (episode_id) WHERE mark = 'O'
), options AS (
    SELECT player_id, mark, state, action AS played, coalesce(q, 0) AS worth,
           max(coalesce(q, 0)) OVER (PARTITION BY player_id, mark, state) AS best_worth,
           row_number() OVER (PARTITION BY player_id, mark, state ORDER BY coalesce(q, 0) DESC, action) AS place
    FROM (SELECT DISTINCT player_id, mark, state, unnest(range(9)) AS action FROM q_values)
    LEFT JOIN q_values USING (player_id, mark, state, action)
    WHERE substr(state, action + 1, 1) = '-'
)
SELECT player_id, count(*) AS n_moves, count(place) AS n_known, count(*) FILTER (place = 1) AS n_agree,
       avg(best_worth - worth) AS mean_regret
FROM machine_moves LEFT JOIN options USING (player_id, mark, state, played) GROUP BY player_id
"""
