"""The jobs' results stated as SQL (DuckDB dialect) over the raw tables.

Each constant is one self-contained statement named for what it computes,
written independently of the DataFrame code so the two can be compared.
Shared pieces are the ``WITH`` fragments below; every statement reads the
raw tables by their names.
"""

from __future__ import annotations

# ------------------------------------------------------------- fragments

TARGETS = "targets AS (SELECT DISTINCT user_id FROM target_members WHERE user_id IS NOT NULL)"

ACTIVE = ("active AS (SELECT DISTINCT item_id FROM postings "
          "WHERE active_during_test = '1' AND item_id IS NOT NULL)")

VALID = """valid AS (
  SELECT user_id, item_id, interaction_type, ts FROM interactions
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND interaction_type IS NOT NULL AND ts IS NOT NULL
    AND interaction_type IN (1, 2, 3, 4))"""

SHOWN = """imp_lists AS (
  SELECT user_id, year, week, list_filter(string_split(items, ','), lambda x: x <> '') AS toks
  FROM impressions
), shown AS (
  SELECT user_id, year, week, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position,
         CAST(unnest(toks) AS BIGINT) AS item_id
  FROM imp_lists
  WHERE len(toks) > 0 AND NOT list_bool_or(list_transform(toks, lambda x: TRY_CAST(x AS BIGINT) IS NULL)))"""

HISTORY = f"""{TARGETS}, {ACTIVE}, {VALID}, {SHOWN}, events AS (
  SELECT 'hist_interactions' AS run, user_id, item_id FROM valid WHERE interaction_type IN (1, 2, 3)
  UNION ALL
  SELECT 'hist_impressions', user_id, item_id FROM shown
), counts AS (
  SELECT run, user_id, item_id, count(*) AS n FROM events
  WHERE user_id IN (SELECT user_id FROM targets) AND item_id IN (SELECT item_id FROM active)
  GROUP BY run, user_id, item_id
), hist AS (
  SELECT run, user_id, item_id, CAST(rank AS INTEGER) AS rank, CAST(n AS DOUBLE) AS score FROM (
    SELECT *, row_number() OVER (PARTITION BY run, user_id ORDER BY n DESC, item_id) AS rank FROM counts)
  WHERE rank <= 30)"""

RUNS = """sub_lists AS (
  SELECT run, user_id, min(recommended_items) AS text FROM submissions
  WHERE user_id IS NOT NULL GROUP BY run, user_id
), sub_ids AS (
  SELECT run, user_id,
         list_filter(list_transform(list_filter(string_split(text, ','), lambda x: x <> ''),
                                    lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL) AS ids
  FROM sub_lists
), runs AS (
  SELECT run, user_id, CAST(unnest(ids) AS BIGINT) AS item_id,
         CAST(generate_subscripts(ids, 1) AS INTEGER) AS rank
  FROM sub_ids WHERE len(ids) > 0
  UNION ALL
  SELECT run, user_id, CAST(NULL AS BIGINT), CAST(NULL AS INTEGER) FROM sub_ids WHERE len(ids) = 0)"""

TEN = f"""{HISTORY}, {RUNS}, ten AS (
  SELECT run, user_id, item_id, rank FROM runs
  WHERE run IN ('cf_user_knn', 'cf_item_knn', 'cf_als', 'cf_bpr', 'cf_item_sim', 'cf_cooccur',
                'cb_tfidf', 'cb_concepts')
  UNION ALL SELECT run, user_id, item_id, rank FROM hist
), first AS (
  SELECT run, user_id, item_id, min(rank) AS rank FROM ten WHERE item_id IS NOT NULL
  GROUP BY run, user_id, item_id)"""

CLEAN = f"""{ACTIVE}, hold_lists AS (
  SELECT user_id, min(items) AS items FROM holdout WHERE user_id IS NOT NULL GROUP BY user_id
), hold_toks AS (
  SELECT user_id, unnest(list_filter(string_split(items, ','), lambda x: x <> '')) AS tok FROM hold_lists
), clean AS (
  SELECT DISTINCT user_id, TRY_CAST(tok AS BIGINT) AS item_id FROM hold_toks
  WHERE TRY_CAST(tok AS BIGINT) IN (SELECT item_id FROM active)
), sizes AS (SELECT user_id, count(*) AS n FROM clean GROUP BY user_id)"""

# Per-member metrics of the lists in a CTE named ``lists`` (key, user_id, item_id, rank).
METRICS = """l_first AS (
  SELECT key, user_id, item_id, min(rank) AS rank FROM lists WHERE item_id IS NOT NULL
  GROUP BY key, user_id, item_id
), l_hits AS (
  SELECT f.key, f.user_id, f.rank,
         row_number() OVER (PARTITION BY f.key, f.user_id ORDER BY f.rank) AS cum
  FROM l_first f JOIN clean c ON c.user_id = f.user_id AND c.item_id = f.item_id
), l_stats AS (
  SELECT key, user_id,
         count(*) FILTER (WHERE rank <= 2) AS h2, count(*) FILTER (WHERE rank <= 4) AS h4,
         count(*) FILTER (WHERE rank <= 6) AS h6, count(*) FILTER (WHERE rank <= 20) AS h20,
         count(*) FILTER (WHERE rank <= 30) AS h30,
         sum(CASE WHEN rank <= 2 THEN cum / rank ELSE 0 END) AS a2,
         sum(CASE WHEN rank <= 5 THEN cum / rank ELSE 0 END) AS a5,
         sum(CASE WHEN rank <= 10 THEN cum / rank ELSE 0 END) AS a10,
         sum(CASE WHEN rank <= 20 THEN cum / rank ELSE 0 END) AS a20,
         sum(CASE WHEN rank <= 30 THEN 1 / ln(rank + 1) ELSE 0 END) AS dcg
  FROM l_hits GROUP BY key, user_id
), l_ideal AS (
  SELECT s.user_id, sum(1 / ln(r + 1)) AS idcg FROM sizes s, range(1, 31) t(r)
  WHERE r <= least(s.n, 30) GROUP BY s.user_id
), l_members AS (SELECT DISTINCT key, user_id FROM lists
), per_user AS (
  SELECT m.key, m.user_id,
         coalesce(h2, 0) / 2.0 AS p2, coalesce(h4, 0) / 4.0 AS p4, coalesce(h6, 0) / 6.0 AS p6,
         coalesce(h20, 0) / 20.0 AS p20,
         coalesce(h30, 0) / least(s.n, 30) AS recall,
         CAST(coalesce(h30, 0) > 0 AS INTEGER) AS success,
         coalesce(a2, 0) / least(s.n, 2) AS ap2, coalesce(a5, 0) / least(s.n, 5) AS ap5,
         coalesce(a10, 0) / least(s.n, 10) AS ap10, coalesce(a20, 0) / least(s.n, 20) AS ap20,
         CAST(coalesce(dcg, 0) AS DOUBLE) AS dcg, coalesce(dcg, 0) / i.idcg AS ndcg
  FROM l_members m JOIN sizes s ON s.user_id = m.user_id JOIN l_ideal i ON i.user_id = m.user_id
  LEFT JOIN l_stats st ON st.key = m.key AND st.user_id = m.user_id
), scored AS (
  SELECT *, 20 * (p2 + p4 + success + recall) + 10 * (p6 + p20) AS challenge FROM per_user)"""


def _top30(source: str, score: str, order: str = "DESC") -> str:
    """Best 30 per member of ``source`` grouped by member and item, scored by ``score``."""
    return f"""SELECT user_id, item_id, CAST(rank AS INTEGER) AS rank, CAST(score AS DOUBLE) AS score FROM (
  SELECT user_id, item_id, score,
         row_number() OVER (PARTITION BY user_id ORDER BY score {order}, item_id) AS rank FROM (
    SELECT user_id, item_id, {score} AS score FROM {source} GROUP BY user_id, item_id))
WHERE rank <= 30"""


def _dec(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(38, 18))"


def _fixed(expr: str) -> str:
    """A double term rounded half away from zero to a whole number of 10^-9 units, as the jobs round it."""
    return f"CAST(round(({expr}) * 1000000000.0) AS BIGINT)"


def _fixed_sum(expr: str) -> str:
    """Exact sum of fixed-point terms, as a double score."""
    return f"(sum({_fixed(expr)}) / 1000000000.0)"


# ------------------------------------------------------------- history

HISTORY_RECOMMENDATIONS = f"WITH {HISTORY} SELECT run, user_id, item_id, rank, score FROM hist"

FLAGSHIP_RECOMMENDATIONS = f"""WITH {HISTORY}
{_top30('hist', "sum(" + _dec("CASE run WHEN 'hist_interactions' THEN 3 ELSE 2 END") + " - "
        + _dec("rank") + " * " + _dec("0.0001") + ")")}"""

ELIGIBLE_EVENTS = f"""WITH {TARGETS}, {ACTIVE}, {VALID}, {SHOWN}
SELECT source, user_id, item_id FROM (
  SELECT 'interaction' AS source, user_id, item_id FROM valid WHERE interaction_type IN (1, 2, 3)
  UNION ALL SELECT 'impression', user_id, item_id FROM shown)
WHERE user_id IN (SELECT user_id FROM targets) AND item_id IN (SELECT item_id FROM active)"""

SEEN_ITEMS = f"""WITH {SHOWN}
SELECT DISTINCT user_id, item_id FROM (
  SELECT user_id, item_id FROM interactions UNION ALL SELECT user_id, item_id FROM shown)
WHERE user_id IS NOT NULL AND item_id IS NOT NULL"""

MEMBER_ACTIVITY = f"""WITH {VALID}, m AS (SELECT DISTINCT user_id FROM members WHERE user_id IS NOT NULL)
SELECT m.user_id, CAST(count(v.user_id) AS BIGINT) AS interactions
FROM m LEFT JOIN valid v ON v.user_id = m.user_id GROUP BY m.user_id"""

# ------------------------------------------------------------- loaders

LOAD_INTERACTIONS = f"WITH {VALID} SELECT user_id, item_id, interaction_type, ts FROM valid"

LOAD_IMPRESSIONS = f"WITH {SHOWN} SELECT user_id, year, week, position, item_id FROM shown"

LOAD_RUNS = f"WITH {RUNS} SELECT run, user_id, item_id, rank FROM runs"

LOAD_HOLDOUT = """SELECT DISTINCT user_id, TRY_CAST(tok AS BIGINT) AS item_id FROM (
  SELECT user_id, unnest(list_filter(string_split(items, ','), lambda x: x <> '')) AS tok
  FROM holdout WHERE user_id IS NOT NULL)
WHERE TRY_CAST(tok AS BIGINT) IS NOT NULL"""

SCORED = """sc_lists AS (
  SELECT run, user_id, min(scored_items) AS text FROM scored_submissions
  WHERE user_id IS NOT NULL GROUP BY run, user_id
), sc_parts AS (
  SELECT run, user_id, list_transform(list_filter(string_split(text, ','), lambda x: x <> ''),
                                      lambda t: regexp_split_to_array(trim(t), '\\s+')) AS parts
  FROM sc_lists
), sc_ok AS (
  SELECT * FROM sc_parts WHERE NOT list_bool_or(list_transform(parts, lambda p:
      len(p) <> 2 OR TRY_CAST(p[1] AS BIGINT) IS NULL OR TRY_CAST(p[2] AS DOUBLE) IS NULL))
    OR len(parts) = 0
), scored AS (
  SELECT run, user_id, CAST(p[1] AS BIGINT) AS item_id, CAST(pos AS INTEGER) AS position,
         CAST(p[2] AS DOUBLE) AS score
  FROM (SELECT run, user_id, unnest(parts) AS p, generate_subscripts(parts, 1) AS pos FROM sc_ok
        WHERE len(parts) > 0)
  UNION ALL
  SELECT run, user_id, NULL, NULL, NULL FROM sc_ok WHERE len(parts) = 0)"""

LOAD_SCORED_RUNS = f"WITH {SCORED} SELECT run, user_id, item_id, position, score FROM scored"

LOAD_SIMILARITY_LISTS = """WITH lists AS (
  SELECT learner, id, min(pairs) AS pairs FROM similarity_lists WHERE id IS NOT NULL GROUP BY learner, id
), pairs AS (
  SELECT learner, id,
         CAST(unnest(regexp_extract_all(pairs, '\\(\\s*(-?\\d+)\\s*,\\s*([^)\\s]+)\\s*\\)', 1)) AS BIGINT) AS neighbor_id,
         TRY_CAST(unnest(regexp_extract_all(pairs, '\\(\\s*(-?\\d+)\\s*,\\s*([^)\\s]+)\\s*\\)', 2)) AS DOUBLE) AS score
  FROM lists
), best AS (
  SELECT learner, id, neighbor_id, max(score) AS score FROM pairs WHERE score IS NOT NULL
  GROUP BY learner, id, neighbor_id
)
SELECT learner, id, neighbor_id, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY learner, id ORDER BY score DESC, neighbor_id) AS rank FROM best)
WHERE rank <= 30"""

USER_TAG_WEIGHTS = f"""WITH {TARGETS}, tc AS (
  SELECT user_id, tag, max(count) AS count FROM tag_counts
  WHERE user_id IN (SELECT user_id FROM targets) GROUP BY user_id, tag
), w AS (
  SELECT user_id, tag, CAST(count AS DOUBLE) / nullif(max(count) OVER (PARTITION BY user_id), 0) AS weight
  FROM tc
)
SELECT t.user_id, w.tag, w.weight FROM targets t LEFT JOIN w ON w.user_id = t.user_id"""

WRITE_SUBMISSION = f"""WITH {RUNS}
SELECT run, user_id, coalesce(string_agg(CAST(item_id AS VARCHAR), ',' ORDER BY rank), '') AS recommended_items
FROM runs GROUP BY run, user_id"""

# ------------------------------------------------------------- truth

CLEAN_LISTS = f"""{ACTIVE}, hold_lists AS (
  SELECT user_id, min(items) AS items FROM holdout WHERE user_id IS NOT NULL GROUP BY user_id
), hold_tokens AS (
  SELECT user_id, list_filter(string_split(items, ','), lambda x: x <> '') AS toks FROM hold_lists
), hold_positions AS (
  SELECT user_id, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos FROM hold_tokens
), kept AS (
  SELECT t.user_id, len(t.toks) AS before,
         coalesce((SELECT list(CAST(p.tok AS BIGINT) ORDER BY p.pos) FROM hold_positions p
                   WHERE p.user_id = t.user_id AND TRY_CAST(p.tok AS BIGINT) IN (SELECT item_id FROM active)),
                  []::BIGINT[]) AS items
  FROM hold_tokens t)"""

CLEAN_GROUND_TRUTH = f"""WITH {CLEAN_LISTS}
SELECT user_id, items, CAST(before AS INTEGER) AS before, CAST(len(items) AS INTEGER) AS after,
       CAST(before - len(items) AS INTEGER) AS removed FROM kept"""

COLD_START_SPLIT = """SELECT h.user_id, NOT EXISTS (SELECT 1 FROM interactions i WHERE i.user_id = h.user_id) AS cold
FROM (SELECT DISTINCT user_id FROM holdout WHERE user_id IS NOT NULL) h"""

# ------------------------------------------------------------- fusion

VOTING_ENSEMBLE = f"WITH {TEN}\n{_top30('first', 'count(*)')}"

WEIGHTED_VOTING_ENSEMBLE = f"""WITH {TEN}
{_top30('first', "sum(CASE WHEN run IN ('hist_interactions', 'hist_impressions') THEN 4 ELSE 1 END)")}"""

RANK_AVERAGE_ENSEMBLE = f"WITH {TEN}\n{_top30('first', 'floor(sum(rank) / count(*))', 'ASC')}"

INTERLEAVE_ENSEMBLE = f"WITH {TEN}\n{_top30('first', 'max(30 - (rank - 1))')}"

EXPONENTIAL_ENSEMBLE = f"""WITH {TEN}
{_top30('first', _fixed_sum("pow(2.0, 1.0 - 0.0001 * (rank - 1))"))}"""

_FLAT_VALUE = ("CASE WHEN run LIKE 'cf_%' THEN 1 WHEN run = 'hist_interactions' THEN 6 "
               "WHEN run = 'hist_impressions' THEN 5 ELSE 1 END")
_FLAT_DECAY = "CASE WHEN run LIKE 'cf_%' THEN 0.0003 ELSE 0.0001 END"

FLAT_LINEAR_ENSEMBLE = f"""WITH {TEN}
{_top30('first', "sum(" + _dec(_FLAT_VALUE) + " - " + _dec("rank") + " * " + _dec(_FLAT_DECAY) + ")")}"""

_EVAL_SCORE = ("CASE c.run WHEN 'hist_interactions' THEN 82 WHEN 'hist_impressions' THEN 116 "
               "WHEN 'cf_user_knn' THEN 18.9 WHEN 'cf_item_knn' THEN 22.4 WHEN 'cf_als' THEN 33.2 "
               "WHEN 'cf_bpr' THEN 31 WHEN 'cf_item_sim' THEN 22 WHEN 'cf_cooccur' THEN 20 "
               "WHEN 'cb_tfidf' THEN 45 WHEN 'cb_concepts' THEN 37 END")

FLAT_EVALUATION_ENSEMBLE = f"""WITH {TEN}, sizes_n AS (
  SELECT run, count(item_id) AS n FROM ten GROUP BY run
), cut AS (
  SELECT * FROM (SELECT *, max(rank) OVER (PARTITION BY run, user_id) AS last FROM ten
                 WHERE item_id IS NOT NULL AND rank <= 30)
  WHERE rank < last
), cut_first AS (
  SELECT run, user_id, item_id, min(rank) AS rank FROM cut GROUP BY run, user_id, item_id
), terms AS (
  SELECT c.user_id, c.item_id,
         CAST(({_EVAL_SCORE}) AS DOUBLE) * 1000.0 / CAST(s.n AS DOUBLE) * w.weight AS term
  FROM cut_first c JOIN sizes_n s ON s.run = c.run JOIN rank_curve w ON w.rank = c.rank
)
{_top30('terms', f"sum({_dec('term')})")}"""

WEIGHTED_AVERAGE_ENSEMBLE = f"""WITH {SCORED}, sc_first AS (
  SELECT run, user_id, item_id, arg_min(score, position) AS score FROM scored
  WHERE item_id IS NOT NULL GROUP BY run, user_id, item_id
), n_runs AS (SELECT count(DISTINCT run) AS n FROM scored)
{_top30('(SELECT f.*, CAST(1.0 AS DOUBLE) / n AS w FROM sc_first f, n_runs)', f"sum({_dec('w * score')})")}"""

MAX_BLEND_ENSEMBLE = f"""WITH {SCORED}, sc_first AS (
  SELECT run, user_id, item_id, arg_min(score, position) AS score FROM scored
  WHERE item_id IS NOT NULL GROUP BY run, user_id, item_id
)
{_top30('sc_first', 'max(score)')}"""

_RUN_PAIR = f"""{HISTORY}, {RUNS}, prim AS (
  SELECT user_id, item_id, rank FROM hist WHERE run = 'hist_interactions'
), sec AS (
  SELECT user_id, item_id, rank FROM runs WHERE run = 'cb_tfidf'
), members AS (SELECT user_id FROM prim UNION SELECT user_id FROM sec)"""

FILL_MERGE = f"""WITH {_RUN_PAIR}, tagged AS (
  SELECT user_id, item_id, 0 AS prio, rank FROM prim WHERE item_id IS NOT NULL
  UNION ALL SELECT user_id, item_id, 1, rank FROM sec WHERE item_id IS NOT NULL
), best AS (
  SELECT user_id, item_id, min(prio * 1000000 + rank) AS k FROM tagged
  GROUP BY user_id, item_id
), ranked AS (
  SELECT user_id, item_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY k, item_id) AS INTEGER) AS rank
  FROM best
)
SELECT m.user_id, r.item_id, r.rank FROM members m LEFT JOIN ranked r ON r.user_id = m.user_id AND r.rank <= 30"""

SPLICE_MERGE = f"""WITH {_RUN_PAIR}, head AS (
  SELECT user_id, item_id, min(rank) AS rank FROM prim WHERE rank <= 20 GROUP BY user_id, item_id
), fresh AS (
  SELECT user_id, item_id, min(rank) AS rank FROM sec s WHERE item_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM prim p WHERE p.user_id = s.user_id AND p.item_id = s.item_id)
  GROUP BY user_id, item_id
), tail AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rank, item_id) AS pos FROM fresh)
  WHERE pos <= 10
), tagged AS (
  SELECT user_id, item_id, 0 AS prio, rank FROM head UNION ALL SELECT user_id, item_id, 1, pos FROM tail
), ranked AS (
  SELECT user_id, item_id,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY prio, rank, item_id) AS INTEGER) AS rank
  FROM tagged
)
SELECT m.user_id, r.item_id, r.rank FROM members m LEFT JOIN ranked r ON r.user_id = m.user_id"""

PRIORITY_VOTE_MERGE = f"""WITH {HISTORY}, {RUNS}, votes AS (
  SELECT DISTINCT user_id, item_id, 3 AS w FROM hist WHERE run = 'hist_interactions'
  UNION ALL SELECT DISTINCT user_id, item_id, 2 FROM hist WHERE run = 'hist_impressions'
  UNION ALL SELECT DISTINCT user_id, item_id, 1 FROM runs WHERE run = 'cb_tfidf' AND item_id IS NOT NULL
)
{_top30('votes', 'sum(w)')}"""

SEEN_FILTERED_RUN = f"""WITH {SHOWN}, {RUNS}, seen AS (
  SELECT DISTINCT user_id, item_id FROM (
    SELECT user_id, item_id FROM interactions UNION ALL SELECT user_id, item_id FROM shown)
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL
), r AS (SELECT * FROM runs WHERE run = 'cb_tfidf'
), kept AS (
  SELECT user_id, item_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rank) AS INTEGER) AS rank
  FROM r WHERE item_id IS NOT NULL AND rank <= 50
    AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = r.user_id AND s.item_id = r.item_id)
)
SELECT m.user_id, k.item_id, k.rank FROM (SELECT DISTINCT user_id FROM r) m
LEFT JOIN kept k ON k.user_id = m.user_id"""

# ------------------------------------------------------------- evaluation

_LISTS_FROM_RUNS = f"{CLEAN}, {RUNS}, lists AS (SELECT run AS key, user_id, item_id, rank FROM runs), {METRICS}"

PER_USER_METRICS = f"""WITH {_LISTS_FROM_RUNS}
SELECT key AS run, user_id, p2, p4, p6, p20, recall, success, ap2, ap5, ap10, ap20, dcg, ndcg, challenge
FROM scored"""

_SUMMARY = f"""{_LISTS_FROM_RUNS}, run_names AS (SELECT DISTINCT run FROM runs
), summary AS (
  SELECT r.run, CAST(count(s.user_id) AS BIGINT) AS users,
         avg(s.recall) AS recall, avg(s.success) AS user_success, avg(s.ap2) AS map2, avg(s.ap5) AS map5,
         avg(s.ap10) AS map10, avg(s.ap20) AS map20, avg(s.ndcg) AS ndcg,
         CAST(coalesce(sum(s.challenge), 0) AS DOUBLE) AS competition_score
  FROM run_names r LEFT JOIN scored s ON s.key = r.run GROUP BY r.run
), members_per_run AS (SELECT run, count(DISTINCT user_id) AS members FROM runs GROUP BY run)"""

METRIC_SUMMARY = f"""WITH {_SUMMARY}
SELECT s.run, s.users, CAST(m.members - s.users AS BIGINT) AS users_without_truth,
       recall, user_success, map2, map5, map10, map20, ndcg
FROM summary s JOIN members_per_run m ON m.run = s.run"""

CHALLENGE_SCORE = f"WITH {_SUMMARY}\nSELECT run, competition_score FROM summary"

EVALUATE_RUNS_LEADERBOARD = f"""WITH {_SUMMARY}
SELECT name, ndcg, competition_score, map10, map2, map20, map5, recall, user_success FROM results_ledger
WHERE name NOT IN (SELECT run FROM summary)
UNION ALL
SELECT run, ndcg, competition_score, map10, map2, map20, map5, recall, user_success FROM summary"""

PERFECT_SCORE = f"""WITH {CLEAN}, lists AS (
  SELECT 'truth' AS key, user_id, item_id,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY item_id) AS INTEGER) AS rank FROM clean
), {METRICS}
SELECT CAST(count(*) AS BIGINT) AS users, avg(recall) AS recall, avg(success) AS user_success,
       avg(ap2) AS map2, avg(ap5) AS map5, avg(ap10) AS map10, avg(ap20) AS map20, avg(ndcg) AS ndcg,
       CAST(coalesce(sum(challenge), 0) AS DOUBLE) AS competition_score
FROM scored"""

COMPARE_RUNS = f"""WITH {RUNS}, a AS (SELECT * FROM runs WHERE run = 'cf_user_knn'
), b AS (SELECT * FROM runs WHERE run = 'cf_item_knn'
), members AS (SELECT user_id FROM a UNION SELECT user_id FROM b
), per_member AS (
  SELECT m.user_id,
         CAST((SELECT count(a.item_id) FROM a WHERE a.user_id = m.user_id) AS BIGINT) AS length,
         CAST((SELECT count(*) FROM a WHERE a.user_id = m.user_id AND a.item_id IN (
               SELECT b.item_id FROM b WHERE b.user_id = m.user_id AND b.item_id IS NOT NULL)) AS BIGINT) AS overlap
  FROM members m
)
SELECT user_id, length, overlap FROM per_member
UNION ALL
SELECT NULL, CAST(coalesce(sum(length), 0) AS BIGINT), CAST(coalesce(sum(overlap), 0) AS BIGINT) FROM per_member"""

RUN_STATISTICS = f"""WITH {CLEAN}, {RUNS}, lens AS (
  SELECT run, user_id, count(item_id) AS len FROM runs GROUP BY run, user_id
), raw AS (
  SELECT run, count(*) AS rows, count(*) FILTER (WHERE user_id IS NULL) AS blank_rows
  FROM submissions GROUP BY run
)
SELECT r.run, CAST(r.rows AS BIGINT) AS rows, CAST(r.blank_rows AS BIGINT) AS blank_rows,
       CAST(count(l.user_id) AS BIGINT) AS users, CAST(coalesce(sum(l.len), 0) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE l.len = 0) AS BIGINT) AS empty_lists, CAST(max(l.len) AS INTEGER) AS longest,
       CAST(count(*) FILTER (WHERE l.user_id IN (SELECT user_id FROM sizes)) AS BIGINT) AS users_with_truth
FROM raw r LEFT JOIN lens l ON l.run = r.run GROUP BY r.run, r.rows, r.blank_rows"""

METRICS_BY_SEGMENT = f"""WITH {_LISTS_FROM_RUNS}
SELECT key AS run,
       CASE WHEN EXISTS (SELECT 1 FROM interactions i WHERE i.user_id = s.user_id) THEN 'warm' ELSE 'cold' END
         AS segment,
       CAST(count(*) AS BIGINT) AS users, avg(recall) AS recall, avg(ndcg) AS ndcg,
       CAST(sum(challenge) AS DOUBLE) AS competition_score
FROM scored s GROUP BY ALL"""

# ------------------------------------------------------------- dataset

_DRAW = "CAST(('0x' || substr(md5('{seed}:' || CAST({col} AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0"

SAMPLE_TEST_USERS = f"""WITH {CLEAN_LISTS}, flags AS (
  SELECT k.user_id, k.items,
         NOT EXISTS (SELECT 1 FROM interactions i WHERE i.user_id = k.user_id) AS cold FROM kept k
)
SELECT user_id, cold, items FROM flags
WHERE {_DRAW.format(seed=2016, col='user_id')} < CASE WHEN cold THEN 0.02505 ELSE 0.1157 END"""

# ------------------------------------------------------------- profiles

def _z(c: str) -> str:
    """A raw field with exact 'NULL' read as '0'."""
    return f"(CASE WHEN {c} = 'NULL' THEN '0' ELSE {c} END)"


def _strict_list(c: str) -> str:
    return (f"(CASE WHEN {_z(c)} = '' THEN []::BIGINT[] "
            f"ELSE list_transform(string_split({_z(c)}, ','), lambda t: TRY_CAST(t AS BIGINT)) END)")


def _lenient_list(c: str) -> str:
    return (f"list_transform(list_filter(string_split({_z(c)}, ','), lambda t: t <> ''), "
            f"lambda t: TRY_CAST(t AS BIGINT))")


def _region(country: str, region: str) -> str:
    return (f"(CASE WHEN {country} = 'de' THEN {region} WHEN {country} = 'at' THEN 18 "
            f"WHEN {country} = 'non_dach' THEN 19 ELSE 17 END)")


_MEMBER_INTS = ["discipline_id", "industry_id", "experience_n_entries_class", "experience_years_experience",
                "experience_years_in_current"]

MEMBER_TYPED = f"""m_rows AS (
  SELECT user_id, min((jobroles, career_level, discipline_id, industry_id, country, region,
                       experience_n_entries_class, experience_years_experience, experience_years_in_current,
                       edu_degree, edu_fieldofstudies)) AS r
  FROM members WHERE user_id IS NOT NULL GROUP BY user_id
), m_raw AS (
  SELECT user_id, r[1] AS jobroles, r[2] AS career_level, r[3] AS discipline_id, r[4] AS industry_id,
         r[5] AS country, r[6] AS region, r[7] AS experience_n_entries_class,
         r[8] AS experience_years_experience, r[9] AS experience_years_in_current, r[10] AS edu_degree,
         r[11] AS edu_fieldofstudies
  FROM m_rows
), m_typed AS (
  SELECT user_id, {_strict_list('jobroles')} AS jobroles,
         CASE WHEN {_z('career_level')} IN ('', '0') THEN 3 ELSE TRY_CAST({_z('career_level')} AS INTEGER) END
           AS career_level,
         {', '.join(f"TRY_CAST({_z(c)} AS INTEGER) AS {c}" for c in _MEMBER_INTS)},
         {_z('country')} AS country, TRY_CAST({_z('region')} AS INTEGER) AS region_given,
         CASE WHEN {_z('edu_degree')} = '' THEN 0 ELSE TRY_CAST({_z('edu_degree')} AS INTEGER) END AS edu_degree,
         {_strict_list('edu_fieldofstudies')} AS edu_fieldofstudies
  FROM m_raw
), m_ok AS (
  SELECT * FROM m_typed WHERE NOT coalesce(list_bool_or(list_transform(jobroles, lambda x: x IS NULL)), false)
    AND NOT coalesce(list_bool_or(list_transform(edu_fieldofstudies, lambda x: x IS NULL)), false)
    AND career_level IS NOT NULL AND region_given IS NOT NULL AND edu_degree IS NOT NULL
    AND {' AND '.join(f'{c} IS NOT NULL' for c in _MEMBER_INTS)})"""

LOAD_MEMBER_PROFILES = f"""WITH {MEMBER_TYPED}
SELECT user_id, jobroles, career_level, discipline_id, industry_id, country,
       CAST({_region('country', 'region_given')} AS INTEGER) AS region,
       experience_n_entries_class, experience_years_experience, experience_years_in_current, edu_degree,
       edu_fieldofstudies
FROM m_ok"""

_POSTING_INTS = ["discipline_id", "industry_id", "employment", "active_during_test"]

POSTING_TYPED = f"""p_rows AS (
  SELECT item_id, min((title, career_level, discipline_id, industry_id, country, region, latitude, longitude,
                       employment, tags, ts, active_during_test)) AS r
  FROM postings WHERE item_id IS NOT NULL GROUP BY item_id
), p_raw AS (
  SELECT item_id, r[1] AS title, r[2] AS career_level, r[3] AS discipline_id, r[4] AS industry_id,
         r[5] AS country, r[6] AS region, r[7] AS latitude, r[8] AS longitude, r[9] AS employment,
         r[10] AS tags, r[11] AS ts, r[12] AS active_during_test
  FROM p_rows
), p_typed AS (
  SELECT item_id, {_lenient_list('title')} AS title,
         CASE WHEN {_z('career_level')} = '' THEN 3 ELSE TRY_CAST({_z('career_level')} AS INTEGER) END
           AS career_level,
         {', '.join(f"TRY_CAST({_z(c)} AS INTEGER) AS {c}" for c in _POSTING_INTS)},
         {_z('country')} AS country, TRY_CAST({_z('region')} AS INTEGER) AS region_given,
         TRY_CAST({_z('latitude')} AS DOUBLE) AS latitude, TRY_CAST({_z('longitude')} AS DOUBLE) AS longitude,
         {_lenient_list('tags')} AS tags, TRY_CAST({_z('ts')} AS BIGINT) AS ts
  FROM p_raw
), p_ok AS (
  SELECT * FROM p_typed WHERE NOT coalesce(list_bool_or(list_transform(title, lambda x: x IS NULL)), false)
    AND NOT coalesce(list_bool_or(list_transform(tags, lambda x: x IS NULL)), false)
    AND career_level IS NOT NULL AND region_given IS NOT NULL AND latitude IS NOT NULL
    AND longitude IS NOT NULL AND ts IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in _POSTING_INTS)})"""

LOAD_POSTINGS = f"""WITH {POSTING_TYPED}
SELECT item_id, title, career_level, discipline_id, industry_id, country,
       CAST({_region('country', 'region_given')} AS INTEGER) AS region, latitude, longitude, employment, tags, ts,
       active_during_test
FROM p_ok"""

VALIDATE_RAW_TABLES = f"""WITH {MEMBER_TYPED}, {POSTING_TYPED}, c AS (
  SELECT 'members' AS "table", 'repeat' AS "check", (SELECT count(*) FROM members) -
         (SELECT count(*) FROM (SELECT DISTINCT * FROM members)) AS rows, 1 AS o
  UNION ALL SELECT 'members', 'unparsable',
         (SELECT count(*) FROM m_typed) - (SELECT count(*) FROM m_ok), 2
  UNION ALL SELECT 'postings', 'unparsable',
         (SELECT count(*) FROM p_typed) - (SELECT count(*) FROM p_ok), 3
  UNION ALL SELECT 'interactions', 'repeat', (SELECT count(*) FROM interactions) -
         (SELECT count(*) FROM (SELECT DISTINCT * FROM interactions)), 4
  UNION ALL SELECT 'interactions', 'missing', (SELECT count(*) FROM interactions WHERE user_id IS NULL
         OR item_id IS NULL OR interaction_type IS NULL OR ts IS NULL), 5
  UNION ALL SELECT 'interactions', 'bad_type', (SELECT count(*) FROM interactions
         WHERE interaction_type IS NOT NULL AND interaction_type NOT IN (1, 2, 3, 4)), 6
  UNION ALL SELECT 'interactions', 'unknown_member', (SELECT count(*) FROM interactions i
         WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.user_id = i.user_id)), 7
  UNION ALL SELECT 'interactions', 'unknown_posting', (SELECT count(*) FROM interactions i
         WHERE NOT EXISTS (SELECT 1 FROM postings p WHERE p.item_id = i.item_id)), 8
  UNION ALL SELECT 'impressions', 'repeat', (SELECT count(*) FROM impressions) -
         (SELECT count(*) FROM (SELECT DISTINCT * FROM impressions)), 9
  UNION ALL SELECT 'impressions', 'empty_list', (SELECT count(*) FROM impressions
         WHERE len(list_filter(string_split(items, ','), lambda x: x <> '')) = 0), 10
  UNION ALL SELECT 'submissions', 'repeat', (SELECT count(*) FROM submissions) -
         (SELECT count(*) FROM (SELECT DISTINCT * FROM submissions)), 11
  UNION ALL SELECT 'submissions', 'blank_member', (SELECT count(*) FROM submissions WHERE user_id IS NULL), 12
  UNION ALL SELECT 'holdout', 'empty_list', (SELECT count(*) FROM holdout
         WHERE len(list_filter(string_split(items, ','), lambda x: x <> '')) = 0), 13
)
SELECT "table", "check", CAST(rows AS BIGINT) AS rows FROM c"""

# ------------------------------------------------------------- stacks

def _linear_layer(name: str, source: str, params: dict[str, tuple[str, str]]) -> str:
    """One layer of the linear stack over ``source`` (run, user_id, item_id, rank) as CTE ``name``."""
    value = "CASE run " + " ".join(f"WHEN '{r}' THEN {v}" for r, (v, _) in params.items()) + " END"
    decay = "CASE run " + " ".join(f"WHEN '{r}' THEN {d}" for r, (_, d) in params.items()) + " END"
    runs_in = ", ".join(f"'{r}'" for r in params)
    return f"""{name}_first AS (
  SELECT run, user_id, item_id, min(rank) AS rank FROM {source}
  WHERE item_id IS NOT NULL AND run IN ({runs_in}) GROUP BY run, user_id, item_id
), {name}_sum AS (
  SELECT user_id, item_id,
         sum({_dec(value)} - {_dec('rank')} * {_dec(decay)}) AS score
  FROM {name}_first GROUP BY user_id, item_id
), {name} AS (
  SELECT user_id, item_id, CAST(rank AS INTEGER) AS rank, CAST(score AS DOUBLE) AS score FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM {name}_sum)
  WHERE rank <= 30)"""


_CF = ["cf_user_knn", "cf_item_knn", "cf_als", "cf_bpr", "cf_item_sim", "cf_cooccur"]

LINEAR_STACK = f"""{TEN},
{_linear_layer('l11', 'ten', {r: ('1', '0.0001') for r in _CF})},
{_linear_layer('l12', 'ten', {'cb_tfidf': ('1', '0.0001'), 'cb_concepts': ('1', '0.00025')})},
l2_in AS (
  SELECT 'layer_1.1' AS run, user_id, item_id, rank FROM l11
  UNION ALL SELECT 'layer_1.2', user_id, item_id, rank FROM l12
),
{_linear_layer('l2', 'l2_in', {'layer_1.1': ('1', '0.0001'), 'layer_1.2': ('1', '0.00015')})},
l3_in AS (
  SELECT run, user_id, item_id, rank FROM ten WHERE run IN ('hist_interactions', 'hist_impressions')
  UNION ALL SELECT 'layer_2', user_id, item_id, rank FROM l2
),
{_linear_layer('l3', 'l3_in', {'hist_interactions': ('2', '0.0001'), 'hist_impressions': ('2', '-0.0001'),
                               'layer_2': ('1', '0.0001')})}"""

LAYERED_LINEAR_ENSEMBLE = f"WITH {LINEAR_STACK}\nSELECT user_id, item_id, rank, score FROM l3"

LAYER_METRICS = f"""WITH {LINEAR_STACK}, {CLEAN.replace(ACTIVE + ', ', '', 1)}, lists AS (
  SELECT run AS key, user_id, item_id, rank FROM ten
  UNION ALL SELECT 'layer_1.1', user_id, item_id, rank FROM l11
  UNION ALL SELECT 'layer_1.2', user_id, item_id, rank FROM l12
  UNION ALL SELECT 'layer_2', user_id, item_id, rank FROM l2
  UNION ALL SELECT 'layer_3', user_id, item_id, rank FROM l3
), {METRICS}, stage_names AS (
  SELECT unnest(['cf_user_knn', 'cf_item_knn', 'cf_als', 'cf_bpr', 'cf_item_sim', 'cf_cooccur', 'cb_tfidf',
                 'cb_concepts', 'hist_interactions', 'hist_impressions', 'layer_1.1', 'layer_1.2', 'layer_2',
                 'layer_3']) AS stage
)
SELECT n.stage, CAST(count(s.user_id) AS BIGINT) AS users, avg(s.recall) AS recall, avg(s.ndcg) AS ndcg,
       CAST(coalesce(sum(s.challenge), 0) AS DOUBLE) AS competition_score
FROM stage_names n LEFT JOIN scored s ON s.key = n.stage GROUP BY n.stage"""

def _evaluation_layer(name: str, source: str, scores: dict[str, str]) -> str:
    """Evaluation-weighted fusion of ``source`` as CTE ``name``: s * 1000 / N * w(rank), last entry dropped."""
    s_case = "CASE c.run " + " ".join(f"WHEN '{r}' THEN {v}" for r, v in scores.items()) + " END"
    runs_in = ", ".join(f"'{r}'" for r in scores)
    return f"""{name}_in AS (SELECT * FROM {source} WHERE run IN ({runs_in})
), {name}_n AS (SELECT run, count(item_id) AS n FROM {name}_in GROUP BY run
), {name}_cut AS (
  SELECT * FROM (SELECT *, max(rank) OVER (PARTITION BY run, user_id) AS last FROM {name}_in
                 WHERE item_id IS NOT NULL AND rank <= 30)
  WHERE rank < last
), {name}_first AS (
  SELECT run, user_id, item_id, min(rank) AS rank FROM {name}_cut GROUP BY run, user_id, item_id
), {name}_terms AS (
  SELECT c.user_id, c.item_id,
         CAST(({s_case}) AS DOUBLE) * 1000.0 / CAST(s.n AS DOUBLE) * w.weight AS term
  FROM {name}_first c JOIN {name}_n s ON s.run = c.run JOIN rank_curve w ON w.rank = c.rank
), {name} AS (
  {_top30(name + '_terms', f"sum({_dec('term')})")})"""


LAYERED_EVALUATION_ENSEMBLE = f"""WITH {LINEAR_STACK}, e3_src AS (
  SELECT run, user_id, item_id, rank FROM ten WHERE run IN ('hist_interactions', 'hist_impressions')
  UNION ALL SELECT 'layer_2', user_id, item_id, rank FROM l2
),
{_evaluation_layer('e3', 'e3_src', {'hist_interactions': '82', 'hist_impressions': '116', 'layer_2': '52'})}
SELECT user_id, item_id, rank, score FROM e3"""


# ------------------------------------------------------------- sampling

_TRAIN = f"""{CLEAN_LISTS}, test_flags AS (
  SELECT k.user_id, k.items,
         NOT EXISTS (SELECT 1 FROM interactions i WHERE i.user_id = k.user_id) AS cold FROM kept k
), test AS (
  SELECT user_id, cold, items FROM test_flags
  WHERE {_DRAW.format(seed=2016, col='user_id')} < CASE WHEN cold THEN 0.02505 ELSE 0.1157 END
), pool AS (
  SELECT m.user_id, NOT EXISTS (SELECT 1 FROM interactions i WHERE i.user_id = m.user_id) AS cold
  FROM (SELECT DISTINCT user_id FROM members WHERE user_id IS NOT NULL) m
  WHERE m.user_id NOT IN (SELECT user_id FROM test)
), cold_draw AS (
  SELECT user_id, cold FROM (SELECT *, {_DRAW.format(seed=2017, col='user_id')} AS h FROM pool WHERE cold)
  WHERE h < 0.016 ORDER BY h, user_id LIMIT 9000
), warm_draw AS (
  SELECT user_id, cold FROM (SELECT *, {_DRAW.format(seed=2018, col='user_id')} AS h FROM pool WHERE NOT cold)
  WHERE h < 0.028 ORDER BY h, user_id LIMIT 21000
), sampled AS (
  SELECT user_id, 'train' AS role, cold FROM cold_draw
  UNION ALL SELECT user_id, 'train', cold FROM warm_draw
  UNION ALL SELECT user_id, 'test', cold FROM test
)"""

SAMPLE_TRAINING_USERS = f"WITH {_TRAIN}\nSELECT user_id, role, cold FROM sampled"

SAMPLE_POSTINGS = f"""WITH {_TRAIN}, items AS (SELECT DISTINCT item_id FROM postings WHERE item_id IS NOT NULL
), interacted AS (
  SELECT DISTINCT item_id FROM interactions WHERE user_id IN (SELECT user_id FROM sampled)
), in_truth AS (SELECT DISTINCT unnest(items) AS item_id FROM test)
SELECT item_id, CASE WHEN item_id IN (SELECT item_id FROM interacted) THEN 'interacted'
                     WHEN item_id IN (SELECT item_id FROM in_truth) THEN 'truth'
                     ELSE 'sampled' END AS reason
FROM items
WHERE item_id IN (SELECT item_id FROM interacted) OR item_id IN (SELECT item_id FROM in_truth)
   OR {_DRAW.format(seed=2019, col='item_id')} < 0.045"""


RUN_COVERAGE = f"""WITH {ACTIVE}, {RUNS}, e AS (
  SELECT r.run, r.item_id, r.item_id IN (SELECT item_id FROM active) AS is_active FROM runs r
  WHERE r.item_id IS NOT NULL
), per_run AS (
  SELECT run, count(*) AS entries, count(DISTINCT item_id) AS distinct_items,
         count(DISTINCT item_id) FILTER (WHERE is_active) AS active_items,
         count(*) FILTER (WHERE NOT is_active) AS inactive_entries
  FROM e GROUP BY run
), members AS (SELECT run, count(DISTINCT user_id) AS users FROM runs GROUP BY run)
SELECT m.run, CAST(m.users AS BIGINT) AS users, CAST(coalesce(p.entries, 0) AS BIGINT) AS entries,
       CAST(coalesce(p.distinct_items, 0) AS BIGINT) AS distinct_items,
       CAST(coalesce(p.active_items, 0) AS BIGINT) AS active_items,
       coalesce(p.active_items, 0) / nullif((SELECT count(*) FROM active), 0) AS catalog_coverage,
       CAST(p.inactive_entries AS DOUBLE) / nullif(p.entries, 0) AS inactive_entry_share
FROM members m LEFT JOIN per_run p ON p.run = m.run"""


# ------------------------------------------------------------- streaming (final tables)

STREAMING_HISTORY_RECOMMENDATIONS = f"""WITH {HISTORY}
SELECT user_id, item_id, rank, score FROM hist WHERE run = 'hist_interactions'"""

STREAMING_IMPRESSION_RECOMMENDATIONS = f"""WITH {HISTORY}
SELECT user_id, item_id, rank, score FROM hist WHERE run = 'hist_impressions'"""

STREAMING_POSTING_RESPONSE = f"""WITH {VALID}, {SHOWN}, prompted AS (
  SELECT DISTINCT item_id, year AS iso_year, week AS iso_week, user_id FROM shown WHERE user_id IS NOT NULL
), responses AS (
  SELECT DISTINCT item_id, CAST(isoyear(epoch_ms(ts * 1000)) AS INTEGER) AS iso_year,
         CAST(week(epoch_ms(ts * 1000)) AS INTEGER) AS iso_week, user_id
  FROM valid WHERE interaction_type IN (1, 2, 3)
), either AS (SELECT * FROM prompted UNION SELECT * FROM responses
), c AS (
  SELECT item_id, iso_year, iso_week,
         count(*) FILTER (WHERE e IN (SELECT p FROM prompted p)) AS shown,
         count(*) FILTER (WHERE e IN (SELECT p FROM prompted p) AND e IN (SELECT r FROM responses r)) AS responded,
         count(*) FILTER (WHERE e NOT IN (SELECT p FROM prompted p)) AS unprompted
  FROM either e GROUP BY ALL)
SELECT *, CASE WHEN shown > 0 THEN responded / shown END AS rate FROM c"""

STREAMING_WEEKLY_ACTIVITY = f"""WITH {VALID}
SELECT user_id, CAST(isoyear(to_timestamp(ts)) AS INTEGER) AS iso_year,
       CAST(week(to_timestamp(ts)) AS INTEGER) AS iso_week, interaction_type,
       CAST(count(*) AS BIGINT) AS events
FROM valid GROUP BY ALL"""

# ------------------------------------------------------------- baseline and report

POPULARITY_BASELINE = f"""WITH {TARGETS}, {ACTIVE}, {VALID}, warm AS (
  SELECT user_id FROM targets WHERE user_id IN (SELECT user_id FROM valid WHERE interaction_type IN (1, 2, 3))
), pop AS (
  SELECT item_id, CAST(count(*) AS DOUBLE) AS score FROM valid
  WHERE interaction_type IN (1, 2, 3) AND item_id IN (SELECT item_id FROM active)
  GROUP BY item_id ORDER BY score DESC, item_id LIMIT 30
), ranked AS (
  SELECT item_id, CAST(row_number() OVER (ORDER BY score DESC, item_id) AS INTEGER) AS rank, score FROM pop
)
SELECT w.user_id, r.item_id, r.rank, r.score FROM warm w, ranked r"""

DATASET_REPORT = f"""WITH {ACTIVE}, {SHOWN}, m AS (SELECT DISTINCT user_id FROM members WHERE user_id IS NOT NULL
), p AS (SELECT DISTINCT item_id FROM postings WHERE item_id IS NOT NULL
), t AS (SELECT DISTINCT user_id FROM holdout WHERE user_id IS NOT NULL
), acted AS (SELECT DISTINCT user_id FROM interactions WHERE user_id IS NOT NULL
), shown_to AS (SELECT DISTINCT user_id FROM impressions WHERE user_id IS NOT NULL
), toks AS (
  SELECT TRY_CAST(unnest(list_filter(string_split(items, ','), lambda x: x <> '')) AS BIGINT) AS item_id
  FROM holdout
), dt AS (SELECT DISTINCT item_id FROM toks WHERE item_id IS NOT NULL
), c AS (
  SELECT (SELECT count(*) FROM m) AS members, (SELECT count(*) FROM p) AS postings,
         (SELECT count(*) FROM t) AS test_users,
         (SELECT count(*) FROM t WHERE user_id IN (SELECT user_id FROM m)) AS test_users_in_members,
         (SELECT count(*) FROM interactions) AS interactions,
         (SELECT count(*) FROM m WHERE user_id IN (SELECT user_id FROM acted)) AS members_with_interactions,
         (SELECT count(*) FROM t WHERE user_id IN (SELECT user_id FROM acted)) AS test_users_with_interactions,
         (SELECT count(*) FROM p WHERE item_id IN (SELECT item_id FROM interactions)) AS interacted_postings,
         (SELECT count(*) FROM toks) AS test_items,
         (SELECT count(*) FROM dt) AS distinct_test_items,
         (SELECT count(*) FROM dt WHERE item_id IN (SELECT item_id FROM p)) AS test_items_in_postings,
         (SELECT count(*) FROM active) AS active_postings,
         (SELECT count(*) FROM interactions WHERE item_id IN (SELECT item_id FROM active)) AS active_interactions,
         (SELECT count(*) FROM m WHERE user_id NOT IN (SELECT user_id FROM acted)) AS members_without_interactions,
         (SELECT count(*) FROM m WHERE user_id NOT IN (SELECT user_id FROM shown_to)) AS members_without_impressions,
         (SELECT count(*) FROM m WHERE user_id NOT IN (SELECT user_id FROM acted)
                                   AND user_id NOT IN (SELECT user_id FROM shown_to)) AS members_with_nothing,
         (SELECT count(*) FROM t WHERE user_id NOT IN (SELECT user_id FROM acted)
                                   AND user_id NOT IN (SELECT user_id FROM shown_to)) AS test_users_with_nothing
)
SELECT CAST(members AS BIGINT) AS members, CAST(postings AS BIGINT) AS postings,
       CAST(test_users AS BIGINT) AS test_users, CAST(test_users_in_members AS BIGINT) AS test_users_in_members,
       CAST(interactions AS BIGINT) AS interactions,
       CAST(members_with_interactions AS BIGINT) AS members_with_interactions,
       CAST(test_users_with_interactions AS BIGINT) AS test_users_with_interactions,
       CAST(interacted_postings AS BIGINT) AS interacted_postings, CAST(test_items AS BIGINT) AS test_items,
       CAST(distinct_test_items AS BIGINT) AS distinct_test_items,
       CAST(test_items_in_postings AS BIGINT) AS test_items_in_postings,
       CAST(active_postings AS BIGINT) AS active_postings,
       CAST(active_postings AS DOUBLE) / nullif(postings, 0) AS active_ratio,
       CAST(active_interactions AS BIGINT) AS active_interactions,
       CAST(members_without_interactions AS BIGINT) AS members_without_interactions,
       CAST(members_without_impressions AS BIGINT) AS members_without_impressions,
       CAST(members_with_nothing AS BIGINT) AS members_with_nothing,
       CAST(test_users_with_nothing AS BIGINT) AS test_users_with_nothing,
       CAST(interactions AS DOUBLE) / nullif(members, 0) AS interactions_per_member,
       CAST(test_items AS DOUBLE) / nullif(test_users, 0) AS test_items_per_user
FROM c"""


# Query name -> statement, for the queries whose result the SQL states.
BY_QUERY = {
    "history_recommendations": HISTORY_RECOMMENDATIONS,
    "flagship_recommendations": FLAGSHIP_RECOMMENDATIONS,
    "eligible_events": ELIGIBLE_EVENTS,
    "seen_items": SEEN_ITEMS,
    "member_activity": MEMBER_ACTIVITY,
    "load_interactions": LOAD_INTERACTIONS,
    "load_impressions": LOAD_IMPRESSIONS,
    "load_runs": LOAD_RUNS,
    "load_holdout": LOAD_HOLDOUT,
    "load_scored_runs": LOAD_SCORED_RUNS,
    "load_similarity_lists": LOAD_SIMILARITY_LISTS,
    "user_tag_weights": USER_TAG_WEIGHTS,
    "write_submission": WRITE_SUBMISSION,
    "clean_ground_truth": CLEAN_GROUND_TRUTH,
    "cold_start_split": COLD_START_SPLIT,
    "per_user_metrics": PER_USER_METRICS,
    "metric_summary": METRIC_SUMMARY,
    "challenge_score": CHALLENGE_SCORE,
    "evaluate_runs_leaderboard": EVALUATE_RUNS_LEADERBOARD,
    "perfect_score": PERFECT_SCORE,
    "compare_runs": COMPARE_RUNS,
    "run_statistics": RUN_STATISTICS,
    "metrics_by_segment": METRICS_BY_SEGMENT,
    "sample_test_users": SAMPLE_TEST_USERS,
    "load_member_profiles": LOAD_MEMBER_PROFILES,
    "load_postings": LOAD_POSTINGS,
    "validate_raw_tables": VALIDATE_RAW_TABLES,
    "layered_linear_ensemble": LAYERED_LINEAR_ENSEMBLE,
    "layer_metrics": LAYER_METRICS,
    "sample_training_users": SAMPLE_TRAINING_USERS,
    "sample_postings": SAMPLE_POSTINGS,
    "run_coverage": RUN_COVERAGE,
    "layered_evaluation_ensemble": LAYERED_EVALUATION_ENSEMBLE,
    "streaming_history_recommendations": STREAMING_HISTORY_RECOMMENDATIONS,
    "streaming_impression_recommendations": STREAMING_IMPRESSION_RECOMMENDATIONS,
    "streaming_weekly_activity": STREAMING_WEEKLY_ACTIVITY,
    "streaming_posting_response": STREAMING_POSTING_RESPONSE,
    "incremental_profile_upsert": LOAD_MEMBER_PROFILES,
    "incremental_run_upsert": LOAD_RUNS,
    "dataset_report": DATASET_REPORT,
}
