"""DuckDB SQL equivalents of the queries in :mod:`tallygrove.queries.game_logs`."""

_LINES = (
    "MMM......|...MMM...|......MMM|M..M..M..|.M..M..M.|..M..M..M|M...M...M|..M.M.M.."
)

# SQL expression for the outcome of the board in the state_after column.
OUTCOME_OF_STATE = f"""
    CASE WHEN regexp_full_match(state_after, '{_LINES.replace("M", "O")}') THEN 'O'
         WHEN regexp_full_match(state_after, '{_LINES.replace("M", "X")}') THEN 'X'
         WHEN contains(state_after, '-') THEN 'open'
         WHEN state_after IS NOT NULL THEN 'draw' END"""

WITH_GAMES = f"""
WITH RECURSIVE openers AS (
    SELECT DISTINCT ON (episode_id) episode_id, player_id, engine, played_at AS started_at,
           CASE WHEN moves.first_mark = 'O' THEN 'O' ELSE 'X' END AS first_mark
    FROM moves ORDER BY episode_id, seq
), turns AS (
    SELECT episode_id, cell, min(seq) AS first_seq, arg_min(played_at, seq) AS clicked_at,
           row_number() OVER (PARTITION BY episode_id ORDER BY min(seq))::INT AS turn
    FROM moves WHERE cell BETWEEN 0 AND 8 GROUP BY episode_id, cell
), positions AS (
    SELECT episode_id, 0 AS ply, NULL::BIGINT AS seq, NULL::TIMESTAMP AS played_at, NULL::INT AS action,
           translate(first_mark, 'XO', 'OX') AS mark, '' AS state_before, '---------' AS state_after, 'open' AS status
    FROM openers
    UNION ALL
    SELECT *, {OUTCOME_OF_STATE} FROM (
        SELECT p.episode_id, turn, first_seq, clicked_at, cell, translate(p.mark, 'XO', 'OX') AS mover,
               p.state_after AS board, left(board, cell) || mover || substr(board, cell + 2) AS state_after
        FROM positions p JOIN turns t ON t.episode_id = p.episode_id AND turn = ply + 1
        WHERE status = 'open')
), plays AS (
    SELECT * FROM positions WHERE ply > 0
), games AS (
    SELECT DISTINCT ON (episode_id) openers.*, ply AS n_plies, state_after AS final_state, status AS outcome,
           CASE WHEN status != 'open' THEN played_at END AS ended_at,
           CASE status WHEN 'O' THEN 1 WHEN 'X' THEN -1 WHEN 'draw' THEN 0 END AS result
    FROM openers JOIN positions USING (episode_id) ORDER BY episode_id, ply DESC
), steps AS (
    SELECT *, CASE WHEN status = 'open' THEN state_after END AS next_state
    FROM plays JOIN games USING (episode_id) WHERE outcome != 'open'
)"""

_OUTCOME_COUNTS = """
    count(*) FILTER (outcome = 'X') AS x_wins, count(*) FILTER (outcome = 'O') AS o_wins,
    count(*) FILTER (outcome = 'draw') AS draws, count(*) FILTER (outcome = 'open') AS unfinished"""

EPISODE_LOG_INGEST = f"""{WITH_GAMES}
SELECT DISTINCT m.episode_id, m.seq, cell,
       CASE WHEN p.ply IS NOT NULL THEN 'accepted' WHEN m.seq > ending.seq THEN 'after_end'
            WHEN cell BETWEEN 0 AND 8 THEN 'taken' ELSE 'bad_cell' END AS verdict,
       p.ply, p.mark
FROM moves m
LEFT JOIN plays p ON p.episode_id = m.episode_id AND p.seq = m.seq
LEFT JOIN (SELECT * FROM plays WHERE status != 'open') ending ON ending.episode_id = m.episode_id
"""

EPISODE_STATES = f"""{WITH_GAMES}
SELECT episode_id, ply, seq, mark, action, state_before, state_after, status FROM plays
"""

EPISODE_OUTCOMES = f"""{WITH_GAMES}
SELECT episode_id, player_id, engine, first_mark, n_plies, final_state, outcome, started_at, ended_at FROM games
"""

EPISODE_TRANSITIONS = f"""{WITH_GAMES}
SELECT episode_id, ply, mark, state_before AS state, action, result AS reward, next_state FROM steps
"""

OUTCOME_SCOREBOARD = f"""{WITH_GAMES}
SELECT player_id, {_OUTCOME_COUNTS} FROM games GROUP BY player_id
"""

RUNNING_SCOREBOARD = f"""{WITH_GAMES}
SELECT episode_id, player_id, row_number() OVER so_far AS game_no, outcome,
       count(*) FILTER (outcome = 'X') OVER so_far AS x_wins, count(*) FILTER (outcome = 'O') OVER so_far AS o_wins
FROM games WHERE outcome != 'open'
WINDOW so_far AS (PARTITION BY player_id ORDER BY ended_at, episode_id)
"""

ENGINE_DAILY_RESULTS = f"""{WITH_GAMES}
SELECT started_at::DATE AS day, engine, first_mark, {_OUTCOME_COUNTS},
       avg(result) AS mean_result, avg(n_plies) FILTER (outcome != 'open') AS mean_plies
FROM games GROUP BY ALL
"""

OPENING_RESULTS = f"""{WITH_GAMES}, openings AS (
    SELECT a.first_mark, a.action AS first_cell, b.action AS reply_cell, count(*) AS n_games,
           count(*) FILTER (a.outcome = a.mark) AS starter_wins, count(*) FILTER (a.outcome = b.mark) AS replier_wins,
           count(*) FILTER (a.outcome = 'draw') AS draws, (replier_wins - starter_wins) / n_games AS reply_value
    FROM steps a JOIN steps b USING (episode_id) WHERE a.ply = 1 AND b.ply = 2 GROUP BY 1, 2, 3
)
SELECT *, row_number() OVER (PARTITION BY first_mark, first_cell ORDER BY reply_value DESC, reply_cell)::INT
          AS reply_rank
FROM openings
"""

TOP_PLAYER_PATTERNS = f"""{WITH_GAMES}, patterns AS (
    SELECT player_id, outcome, string_agg(action::VARCHAR, ',' ORDER BY ply) AS pattern
    FROM steps WHERE mark = 'X' GROUP BY episode_id, player_id, outcome
)
SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, pattern)::INT AS rank, pattern,
       count(*) AS n_games, count(*) FILTER (outcome = 'X') AS x_wins,
       count(*) / sum(count(*)) OVER (PARTITION BY player_id) AS share
FROM patterns GROUP BY player_id, pattern QUALIFY rank <= 3
"""
