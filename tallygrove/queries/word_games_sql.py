"""DuckDB SQL equivalents of the queries in :mod:`tallygrove.queries.word_games`.

DuckDB's ``upper`` maps characters one-to-one, so the sharp s (U+00DF) is replaced with "SS" first.
"""

WITH_SESSIONS = r"""
WITH secrets AS (
    SELECT session_id, upper(replace(coalesce(w.secret, ''), 'ß', 'SS')) AS word,
           list_filter(string_split(word, ''), lambda c: c != '') AS spelling
    FROM word_sessions w
), typed AS (
    SELECT DISTINCT session_id, seq,
           nullif(regexp_extract(upper(replace(raw_text, 'ß', 'SS')), '^[\s\pZ]*(\pL)[\s\pZ]*$', 1), '') AS letter
    FROM attempts
), marked AS (
    SELECT *, CASE WHEN word IS NULL THEN 'no_session' WHEN letter IS NULL THEN 'invalid'
                   WHEN seq > min(seq) OVER (PARTITION BY session_id, letter) THEN 'repeat'
                   WHEN contains(word, letter) THEN 'hit' ELSE 'miss' END AS kind
    FROM typed LEFT JOIN secrets USING (session_id)
), endings AS (
    SELECT session_id, min(seq) AS end_seq, arg_min(CASE kind WHEN 'hit' THEN 'won' ELSE 'lost' END, seq) AS ending
    FROM (SELECT * FROM marked WHERE kind IN ('hit', 'miss')
          QUALIFY row_number() OVER (PARTITION BY session_id, kind ORDER BY seq)
                  = CASE kind WHEN 'hit' THEN list_unique(spelling) ELSE 6 END)
    GROUP BY session_id
), judged AS (
    SELECT *, CASE WHEN seq > end_seq THEN 'after_end' ELSE kind END AS verdict
    FROM marked LEFT JOIN endings USING (session_id)
), settled AS (
    SELECT s.*, coalesce(any_value(ending), 'open') AS status, any_value(end_seq) AS end_seq, list(letter) AS tried,
           coalesce(list(letter) FILTER (verdict = 'hit'), []) AS hits,
           coalesce(list(letter ORDER BY letter) FILTER (verdict = 'miss'), []) AS misses
    FROM secrets s LEFT JOIN judged USING (session_id) GROUP BY s.session_id, s.word, s.spelling
)"""

CLASSIFY_ATTEMPTS = (
    f"{WITH_SESSIONS} SELECT session_id, seq, letter, verdict FROM judged"
)

WORD_SESSION_RUN = f"""{WITH_SESSIONS}
SELECT session_id, word AS secret, status, len(hits)::INT AS n_hits, (6 - len(misses))::INT AS remaining,
       coalesce(array_to_string(misses, ', '), '') AS wrong_letters,
       coalesce(array_to_string([CASE WHEN status = 'lost' OR c IN hits THEN c ELSE '_' END FOR c IN spelling], ' '),
                '') AS display,
       end_seq
FROM settled
"""

SECRET_COVERAGE = rf"""{WITH_SESSIONS}
SELECT session_id, list_unique(spelling)::INT AS n_characters,
       coalesce(array_to_string([c FOR c IN list_sort(list_distinct(spelling)) IF NOT list_contains(tried, c)], ''), '')
           AS uncovered,
       uncovered = '' AS covered, regexp_full_match(word, '\pL+') AS winnable
FROM settled
"""

WORD_DIFFICULTY = f"""{WITH_SESSIONS}
SELECT word AS secret, count(*) FILTER (status = 'won') AS n_won, count(*) FILTER (status = 'lost') AS n_lost,
       count(*) FILTER (status = 'open') AS n_open, n_lost / nullif(n_won + n_lost, 0) AS loss_rate,
       avg(len(misses)) FILTER (status != 'open') AS mean_misses
FROM settled GROUP BY word
"""

LETTER_HIT_RATES = f"""{WITH_SESSIONS}, rates AS (
    SELECT length(word)::INT AS secret_length, letter, count(*) AS n_tried, count(*) FILTER (verdict = 'hit') AS n_hits,
           n_hits / n_tried AS hit_rate
    FROM judged WHERE verdict IN ('hit', 'miss') GROUP BY 1, 2
)
SELECT *, row_number() OVER (PARTITION BY secret_length ORDER BY hit_rate DESC, n_tried DESC, letter)::INT AS rank
FROM rates
"""
