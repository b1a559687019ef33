"""Reference SQL for the named queries, written for DuckDB.

Each constant states in plain SQL what one query returns, over the tables
``run_lines``, ``qrel_lines`` and ``backup_map`` registered as views.  The
test suite runs them in DuckDB and compares the results with the Spark
queries, so the two are independent implementations of the same
definitions.  Queries whose results need special functions (p-values) have
no constant here and are tested against hand-computed values instead.
"""

from __future__ import annotations

# Parsing shared by the run queries: fields split on blanks and tabs, one
# trailing carriage return dropped, numbers only when plainly decimal.
_PARSED_RUN_LINES = r"""
run_fields AS (
  SELECT file_name,
         regexp_extract_all(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END,
                            '[^ \t]+') AS f
  FROM run_lines
),
run_rows AS (
  SELECT file_name, f[6] AS system_name, f[1] AS query_id, f[3] AS doc_id,
         CASE WHEN len(f) <= 6 AND regexp_full_match(f[4], '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(f[4] AS DOUBLE))
              THEN TRY_CAST(trunc(TRY_CAST(f[4] AS DOUBLE)) AS BIGINT) END AS rank,
         CASE WHEN len(f) <= 6 AND regexp_full_match(f[5], '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(f[5] AS DOUBLE))
              THEN TRY_CAST(f[5] AS DOUBLE) END AS score
  FROM run_fields
  WHERE len(f) > 0
),
submitted AS (SELECT * FROM run_rows WHERE starts_with(file_name, 'runs/')),
valid AS (
  SELECT * FROM submitted
  WHERE system_name IS NOT NULL AND query_id IS NOT NULL AND doc_id IS NOT NULL
    AND rank IS NOT NULL AND score IS NOT NULL
),
ranked AS (
  SELECT system_name, query_id, doc_id,
         row_number() OVER (PARTITION BY system_name, query_id ORDER BY score DESC, doc_id) AS rank,
         score
  FROM valid
)"""

_PARSED_QREL_LINES = r"""
qrel_fields AS (
  SELECT file_name,
         regexp_extract_all(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END,
                            '[^ \t]+') AS f
  FROM qrel_lines
),
qrel_rows AS (
  SELECT file_name, f[1] AS query_id, f[3] AS doc_id,
         coalesce(CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(trunc(TRY_CAST(f[4] AS DOUBLE)) AS INTEGER) END, 0) AS relevance
  FROM qrel_fields
  WHERE len(f) > 0
),
qrels AS (
  SELECT query_id, doc_id, max(relevance) AS relevance
  FROM qrel_rows WHERE query_id IS NOT NULL AND doc_id IS NOT NULL
  GROUP BY query_id, doc_id
),
relevant AS (
  SELECT query_id, count(*) FILTER (WHERE relevance > 0) AS total_relevant FROM qrels GROUP BY query_id
),
judged AS (
  SELECT r.*, coalesce(q.relevance, 0) AS relevance
  FROM ranked r LEFT JOIN qrels q ON r.query_id = q.query_id AND r.doc_id = q.doc_id
)"""

_SCORED = r"""
depths AS (SELECT unnest([1, 10, 50, 500, 1000]) AS k),
marked AS (
  SELECT system_name, query_id, rank, relevance, CASE WHEN relevance > 0 THEN 1 ELSE 0 END AS hit,
         sum(CASE WHEN relevance > 0 THEN 1 ELSE 0 END) OVER (
           PARTITION BY system_name, query_id ORDER BY rank ROWS UNBOUNDED PRECEDING) AS cum
  FROM judged
),
lists AS (SELECT DISTINCT system_name, query_id FROM ranked),
per_depth AS (
  SELECT l.system_name, l.query_id, d.k,
         coalesce(sum(m.hit), 0) AS hits,
         coalesce(sum(m.relevance), 0) AS gain,
         coalesce(sum(CASE WHEN m.hit = 1 THEN m.cum / m.rank END), 0) AS ap_sum,
         coalesce(sum(least(m.relevance, 1) / log2(m.rank + 1)), 0) AS dcg
  FROM lists l CROSS JOIN depths d
  LEFT JOIN marked m ON m.system_name = l.system_name AND m.query_id = l.query_id AND m.rank <= d.k
  GROUP BY l.system_name, l.query_id, d.k
),
with_r AS (
  SELECT p.*, coalesce(r.total_relevant, 0) AS total_relevant,
         (SELECT coalesce(sum(1 / log2(j + 1)), 0)
            FROM range(1, least(coalesce(r.total_relevant, 0), p.k) + 1) t(j)) AS idcg
  FROM per_depth p LEFT JOIN relevant r ON p.query_id = r.query_id
),
all_scores AS (
  SELECT system_name, query_id, 'P' AS metric, k, hits / k AS value FROM with_r
  UNION ALL
  SELECT system_name, query_id, 'MAP', k, CASE WHEN total_relevant > 0 THEN ap_sum / total_relevant ELSE 0 END FROM with_r
  UNION ALL
  SELECT system_name, query_id, 'nDCG', k, CASE WHEN total_relevant > 0 THEN dcg / idcg ELSE 0 END FROM with_r
  UNION ALL
  SELECT system_name, query_id, 'GP', k, gain / k FROM with_r
  UNION ALL
  SELECT system_name, query_id, 'DCG', k, dcg FROM with_r
),
scores AS (SELECT system_name, query_id, metric, CAST(k AS INTEGER) AS k, CAST(value AS DOUBLE) AS value
           FROM all_scores WHERE metric IN ('P', 'MAP', 'nDCG')),
means AS (SELECT system_name, metric, k, avg(value) AS value FROM scores GROUP BY ALL)"""


def _runs(body: str) -> str:
    return f"WITH {_PARSED_RUN_LINES}\n{body}"


def _judged(body: str) -> str:
    return f"WITH {_PARSED_RUN_LINES},{_PARSED_QREL_LINES}\n{body}"


def _scored(body: str) -> str:
    return f"WITH {_PARSED_RUN_LINES},{_PARSED_QREL_LINES},{_SCORED}\n{body}"


def _metric(metric: str) -> str:
    return _scored(f"SELECT system_name, query_id, CAST(k AS INTEGER) AS k, CAST(value AS DOUBLE) AS value "
                   f"FROM all_scores WHERE metric = '{metric}'")


READ_RUN_SQL = _runs("SELECT * FROM submitted")
LOAD_RUNS_SQL = READ_RUN_SQL
COERCE_RUN_SQL = READ_RUN_SQL
DROP_INVALID_ROWS_SQL = _runs("SELECT * FROM valid")
READ_QRELS_SQL = f"WITH {_PARSED_QREL_LINES}\nSELECT * FROM qrel_rows"
NORMALIZE_QRELS_SQL = f"WITH {_PARSED_QREL_LINES}\nSELECT * FROM qrels"
BINARIZE_RELEVANCE_SQL = f"WITH {_PARSED_QREL_LINES}\nSELECT query_id, doc_id, least(relevance, 1) AS relevance FROM qrels"
EXPECTED_TOPICS_SQL = (f"WITH {_PARSED_QREL_LINES}\n"
                       "SELECT query_id, bool_or(relevance > 0) AS has_relevant FROM qrels GROUP BY query_id")
TOTAL_RELEVANT_SQL = f"WITH {_PARSED_QREL_LINES}\nSELECT query_id, CAST(total_relevant AS BIGINT) AS total_relevant FROM relevant"
RERANK_BY_SCORE_SQL = _runs("SELECT system_name, query_id, doc_id, CAST(rank AS BIGINT) AS rank, score FROM ranked")
RENUMBER_RANKS_SQL = _runs(
    "SELECT system_name, query_id, doc_id, CAST(row_number() OVER (PARTITION BY system_name, query_id "
    "ORDER BY rank, doc_id, score DESC) AS BIGINT) AS rank, score FROM valid")
TOP_K_SQL = _runs("SELECT system_name, query_id, doc_id, CAST(rank AS BIGINT) AS rank, score FROM ranked WHERE rank <= 10")
SORT_RUNS_SQL = _runs(
    "SELECT CAST(row_number() OVER (ORDER BY system_name, query_id, score DESC, doc_id, rank) AS BIGINT) AS seq, "
    "system_name, query_id, doc_id, CAST(rank AS BIGINT) AS rank, score FROM ranked")
ATTACH_RELEVANCE_SQL = _judged("SELECT system_name, query_id, doc_id, CAST(rank AS BIGINT) AS rank, score, "
                               "CAST(relevance AS INTEGER) AS relevance FROM judged")
RELEVANCE_DISTRIBUTION_SQL = _judged("SELECT CAST(relevance AS INTEGER) AS relevance, count(*) AS rows FROM judged GROUP BY 1")
RELEVANT_RETRIEVED_SQL = _judged(
    "SELECT system_name, query_id, CAST(sum(relevance) AS BIGINT) AS relevance_sum, "
    "count(*) FILTER (WHERE relevance > 0) AS hits FROM judged GROUP BY ALL")
TOPIC_PREVIEW_SQL = _judged(
    "SELECT system_name, query_id, doc_id, CAST(rank AS BIGINT) AS rank, score, CAST(relevance AS INTEGER) AS relevance "
    "FROM judged WHERE query_id = '401' ORDER BY system_name, rank LIMIT 10")

PRECISION_AT_K_SQL = _metric("P")
GAIN_PRECISION_AT_K_SQL = _metric("GP")
AVERAGE_PRECISION_AT_K_SQL = _metric("MAP")
DCG_AT_K_SQL = _metric("DCG")
NDCG_AT_K_SQL = _metric("nDCG")
TOPIC_SCORES_SQL = _scored("SELECT * FROM scores")
SYSTEM_MEANS_SQL = _scored("SELECT * FROM means")
TOPIC_MEANS_SQL = _scored("SELECT query_id, metric, k, avg(value) AS value, count(*) AS systems FROM scores GROUP BY ALL")
LEADERBOARD_SQL = _scored(
    "SELECT CAST(row_number() OVER (ORDER BY value DESC, system_name) AS BIGINT) AS place, system_name, value "
    "FROM means WHERE metric = 'MAP' AND k = 1000")
BEST_MAP_SYSTEM_SQL = LEADERBOARD_SQL
METRIC_SCORES_SQL = _scored("SELECT system_name, value FROM means WHERE metric = 'MAP' AND k = 10")
PER_TOPIC_SCORES_SQL = _scored("SELECT system_name, query_id, value FROM scores WHERE metric = 'MAP' AND k = 1000")
METRIC_COMPARISON_SQL = _scored("SELECT system_name, metric || '@' || k AS label, value FROM means")
SAME_DEPTH_COMPARISON_SQL = _scored("""
, wide AS (
  SELECT system_name,
         max(value) FILTER (WHERE metric = 'P') AS p,
         max(value) FILTER (WHERE metric = 'MAP') AS map,
         max(value) FILTER (WHERE metric = 'nDCG') AS ndcg
  FROM means WHERE k = 10 GROUP BY system_name)
SELECT * FROM wide
UNION ALL SELECT 'Overall', avg(p), avg(map), avg(ndcg) FROM wide""".replace("\n, wide", "SELECT * FROM (WITH wide", 1) + ")")
DEPTH_SUMMARY_SQL = _scored(
    "SELECT system_name, "
    + ", ".join(f"max(value) FILTER (WHERE k = {k}) AS at_{k}" for k in (1, 10, 50, 500, 1000))
    + " FROM means WHERE metric = 'MAP' GROUP BY system_name")
SCORE_MATRIX_SQL = _scored("""
SELECT query_id AS row_label, system_name AS column_label, value FROM scores WHERE metric = 'MAP' AND k = 1000
UNION ALL
SELECT query_id, 'Overall', avg(value) FROM scores WHERE metric = 'MAP' AND k = 1000 GROUP BY query_id
UNION ALL
SELECT 'Overall', system_name, avg(value) FROM scores WHERE metric = 'MAP' AND k = 1000 GROUP BY system_name
UNION ALL
SELECT 'Overall', 'Overall', avg(v) FROM (
  SELECT avg(value) AS v FROM scores WHERE metric = 'MAP' AND k = 1000 GROUP BY query_id)""")
AVERAGE_PRECISION_RETRIEVED_SQL = _judged("""
, hits AS (
  SELECT system_name, query_id, rank,
         row_number() OVER (PARTITION BY system_name, query_id ORDER BY rank) AS cum
  FROM judged WHERE relevance > 0),
per_list AS (SELECT system_name, query_id, sum(cum / rank) / count(*) AS value FROM hits GROUP BY ALL)
SELECT l.system_name, l.query_id, coalesce(p.value, 0) AS value
FROM (SELECT DISTINCT system_name, query_id FROM ranked) l
LEFT JOIN per_list p USING (system_name, query_id)""".replace("\n, hits AS", "SELECT * FROM (WITH hits AS", 1) + ")")
COMBINED_SCORES_SQL = _scored("""
SELECT * FROM (
WITH hits AS (
  SELECT system_name, query_id, rank,
         row_number() OVER (PARTITION BY system_name, query_id ORDER BY rank) AS cum
  FROM judged WHERE relevance > 0),
per_list AS (SELECT system_name, query_id, sum(cum / rank) / count(*) AS value FROM hits GROUP BY ALL),
ap AS (
  SELECT l.system_name, avg(coalesce(p.value, 0)) AS map_retrieved
  FROM lists l LEFT JOIN per_list p USING (system_name, query_id) GROUP BY l.system_name),
pm AS (
  SELECT system_name, """ + ", ".join(f"max(value) FILTER (WHERE k = {k}) AS p_at_{k}" for k in (1, 10, 50, 500, 1000)) + """
  FROM means WHERE metric = 'P' GROUP BY system_name)
SELECT pm.*, ap.map_retrieved FROM pm JOIN ap USING (system_name))""")
PAIRED_SCORES_SQL = _scored("""
SELECT a.metric, a.k, a.query_id, a.system_name AS system_a, b.system_name AS system_b,
       a.value AS value_a, b.value AS value_b, a.value - b.value AS diff
FROM scores a JOIN scores b ON a.metric = b.metric AND a.k = b.k AND a.query_id = b.query_id
WHERE a.system_name < b.system_name""")

NULL_PROFILE_SQL = _runs("""
SELECT * FROM (
WITH c AS (
  SELECT count(*) AS row_count,
         count(*) FILTER (WHERE system_name IS NULL) AS system_name,
         count(*) FILTER (WHERE query_id IS NULL) AS query_id,
         count(*) FILTER (WHERE doc_id IS NULL) AS doc_id,
         count(*) FILTER (WHERE rank IS NULL) AS rank,
         count(*) FILTER (WHERE score IS NULL) AS score
  FROM submitted)
SELECT 'system_name' AS column_name, row_count, system_name AS null_count FROM c
UNION ALL SELECT 'query_id', row_count, query_id FROM c
UNION ALL SELECT 'doc_id', row_count, doc_id FROM c
UNION ALL SELECT 'rank', row_count, rank FROM c
UNION ALL SELECT 'score', row_count, score FROM c
UNION ALL SELECT 'all', row_count, system_name + query_id + doc_id + rank + score FROM c)""")
RANK_START_CHECK_SQL = _runs("""
SELECT min_rank, count(*) AS list_count
FROM (SELECT system_name, query_id, min(rank) AS min_rank FROM valid GROUP BY ALL) GROUP BY min_rank""")
FIND_DUPLICATES_SQL = _runs("""
SELECT * FROM (
  SELECT system_name, query_id, doc_id, rank, score,
         row_number() OVER (PARTITION BY system_name, query_id, doc_id
                            ORDER BY score DESC NULLS LAST, rank ASC NULLS LAST) AS occurrence
  FROM submitted
  WHERE system_name IS NOT NULL AND query_id IS NOT NULL AND doc_id IS NOT NULL)
WHERE occurrence > 1""")
DOC_COUNTS_SQL = _runs("""
SELECT system_name, query_id, count(*) AS doc_count FROM submitted
WHERE system_name IS NOT NULL AND query_id IS NOT NULL GROUP BY ALL""")
SHORT_LISTS_SQL = _runs("""
SELECT system_name, query_id, count(*) AS doc_count FROM submitted
WHERE system_name IS NOT NULL AND query_id IS NOT NULL GROUP BY ALL HAVING count(*) < 950""")
INCOMPLETE_RUNS_SQL = _judged("""
SELECT * FROM (
WITH counts AS (
  SELECT system_name, query_id, count(*) AS doc_count FROM submitted
  WHERE system_name IS NOT NULL AND query_id IS NOT NULL GROUP BY ALL),
topics AS (SELECT DISTINCT query_id FROM qrels),
grid AS (
  SELECT s.system_name, t.query_id, coalesce(c.doc_count, 0) AS doc_count
  FROM (SELECT DISTINCT system_name FROM counts) s CROSS JOIN topics t
  LEFT JOIN counts c ON c.system_name = s.system_name AND c.query_id = t.query_id)
SELECT system_name, avg(doc_count) AS avg_docs, CAST(min(doc_count) AS BIGINT) AS min_docs,
       count(*) FILTER (WHERE doc_count < 950) AS topics_missing_docs
FROM grid GROUP BY system_name HAVING count(*) FILTER (WHERE doc_count < 950) > 0)""")
DROP_NOISY_RUNS_SQL = _judged("""
SELECT * FROM (
WITH counts AS (
  SELECT system_name, query_id, count(*) AS doc_count FROM submitted
  WHERE system_name IS NOT NULL AND query_id IS NOT NULL GROUP BY ALL),
topics AS (SELECT DISTINCT query_id FROM qrels),
grid AS (
  SELECT s.system_name, t.query_id, coalesce(c.doc_count, 0) AS doc_count
  FROM (SELECT DISTINCT system_name FROM counts) s CROSS JOIN topics t
  LEFT JOIN counts c ON c.system_name = s.system_name AND c.query_id = t.query_id),
noisy AS (SELECT system_name FROM grid GROUP BY system_name HAVING count(*) FILTER (WHERE doc_count < 950) > 0)
SELECT * FROM submitted WHERE system_name IS NOT NULL AND system_name NOT IN (SELECT system_name FROM noisy))""")
UNKNOWN_TOPICS_SQL = _judged("""
SELECT query_id, count(*) AS rows, count(DISTINCT file_name) AS files
FROM run_rows WHERE query_id IS NOT NULL AND query_id NOT IN (SELECT query_id FROM qrels) GROUP BY query_id""")
MALFORMED_TOPICS_SQL = _runs("""
SELECT * FROM run_rows WHERE query_id IS NULL OR NOT regexp_full_match(query_id, '[1-9][0-9]*')""")
INSPECT_RUNS_SQL = _runs("""
SELECT file_name, query_id, count(*) AS doc_count, count(*) < 950 AS short,
       NOT coalesce(regexp_full_match(query_id, '[1-9][0-9]*'), false) AS malformed
FROM run_rows GROUP BY file_name, query_id""")
LOAD_REPORT_SQL = _runs("""
SELECT f.file_name, coalesce(r.n, 0) AS rows_loaded, coalesce(r.n, 0) = 0 AS skipped,
       coalesce(r.bad, 0) AS invalid_rows, coalesce(r.bad, 0) > 0 AS has_invalid
FROM (SELECT DISTINCT file_name FROM run_lines) f
LEFT JOIN (SELECT file_name, count(*) AS n, count(*) FILTER (WHERE rank IS NULL OR score IS NULL) AS bad
           FROM run_rows GROUP BY file_name) r USING (file_name)""")
LOAD_BACKUP_RUN_SQL = _runs("""
SELECT b.backup_path,
       CASE WHEN b.backup_path NOT IN (SELECT file_name FROM run_lines) THEN 'missing'
            WHEN coalesce(r.n, 0) = 0 THEN 'empty' ELSE 'loaded' END AS status,
       coalesce(r.n, 0) AS rows_loaded, coalesce(r.systems, 0) AS systems, coalesce(r.topics, 0) AS topics
FROM (SELECT DISTINCT backup_path FROM backup_map) b
LEFT JOIN (SELECT file_name, count(*) AS n, count(DISTINCT system_name) AS systems,
                  count(DISTINCT query_id) AS topics FROM run_rows GROUP BY file_name) r
  ON r.file_name = b.backup_path""")

_FIRST_RANKS = """
first_ranks AS (SELECT system_name, query_id, doc_id, min(rank) AS rank FROM ranked GROUP BY ALL)"""

FUSE_RUNS_SQL = f"""WITH {_PARSED_RUN_LINES},{_FIRST_RANKS},
fused AS (SELECT query_id, doc_id, sum(1.0::DOUBLE / (60 + rank)) AS score, count(*) AS systems FROM first_ranks GROUP BY ALL)
SELECT query_id, doc_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 12) DESC, doc_id) AS rank,
       score, systems
FROM fused"""

ASSESSMENT_POOL_SQL = _judged("""
, pool AS (
  SELECT query_id, doc_id, count(DISTINCT system_name) AS systems, min(rank) AS best_rank
  FROM ranked ANTI JOIN qrels USING (query_id, doc_id) WHERE rank <= 100 GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY systems DESC, best_rank, doc_id) AS place,
       doc_id, systems, best_rank
FROM pool""")

POOL_OVERLAP_SQL = f"""WITH {_PARSED_RUN_LINES},{_FIRST_RANKS},
top AS (
  SELECT system_name, query_id, doc_id FROM first_ranks
  QUALIFY row_number() OVER (PARTITION BY system_name, query_id ORDER BY rank) <= 10
),
lists AS (SELECT DISTINCT system_name, query_id FROM ranked),
shared AS (
  SELECT query_id, a.system_name AS system_a, b.system_name AS system_b, count(*) AS n
  FROM top a JOIN top b USING (query_id, doc_id) WHERE a.system_name < b.system_name GROUP BY ALL
)
SELECT a.query_id, a.system_name AS system_a, b.system_name AS system_b, coalesce(n, 0) AS common, coalesce(n, 0) / 10 AS share
FROM lists a JOIN lists b ON a.query_id = b.query_id AND a.system_name < b.system_name
LEFT JOIN shared s ON s.query_id = a.query_id AND s.system_a = a.system_name AND s.system_b = b.system_name"""

RECALL_PRECISION_CURVE_SQL = _judged("""
, positions AS (
  SELECT system_name, query_id, rank,
         CASE WHEN relevance > 0 AND rank = min(rank) OVER (PARTITION BY system_name, query_id, doc_id) THEN 1 ELSE 0 END AS hit
  FROM judged
), counted AS (
  SELECT *, sum(hit) OVER (PARTITION BY system_name, query_id ORDER BY rank ROWS UNBOUNDED PRECEDING) AS hits FROM positions
), levels AS (SELECT 10 * i AS recall_pct FROM range(11) t(i)
), lists AS (
  SELECT system_name, query_id, recall_pct,
         coalesce(max(hits / rank) FILTER (WHERE total_relevant > 0 AND 100 * hits >= recall_pct * total_relevant), 0) AS value
  FROM counted LEFT JOIN relevant USING (query_id), levels GROUP BY ALL
)
SELECT system_name, recall_pct::INTEGER AS recall_pct, avg(value) AS value, count(*) AS topics FROM lists GROUP BY ALL""")

SCORES_AT_DEPTHS_SQL = TOPIC_SCORES_SQL.replace("[1, 10, 50, 500, 1000]", "[5, 20, 100]")

LEADERBOARD_STABILITY_SQL = _scored("""
, topic_values AS (SELECT system_name, query_id, value FROM scores WHERE metric = 'MAP' AND k = 1000),
without AS (
  SELECT t.query_id, v.system_name, avg(v.value) AS mean
  FROM (SELECT DISTINCT query_id FROM topic_values) t JOIN topic_values v ON v.query_id <> t.query_id GROUP BY ALL
), placings AS (
  SELECT system_name, row_number() OVER (PARTITION BY query_id ORDER BY round(mean, 12) DESC, system_name) AS p FROM without
), board AS (
  SELECT system_name, value, row_number() OVER (ORDER BY round(value, 12) DESC, system_name) AS place
  FROM means WHERE metric = 'MAP' AND k = 1000
)
SELECT system_name, value, place, min(p) AS best_place, max(p) AS worst_place,
       count(*) FILTER (WHERE p <> place) AS topics_moving
FROM board LEFT JOIN placings USING (system_name) GROUP BY ALL""")

TOPIC_DIFFICULTY_REPORT_SQL = _scored("""
, topics AS (
  SELECT query_id, count(*) AS systems, avg(value) AS mean, round(stddev_samp(value), 12) AS spread,
         min(value) AS lowest, max(value) AS highest
  FROM scores WHERE metric = 'MAP' AND k = 1000 GROUP BY query_id
)
SELECT row_number() OVER (ORDER BY round(mean, 12), query_id) AS place, query_id, systems, mean, spread, lowest, highest,
       coalesce(total_relevant, 0) AS total_relevant
FROM topics LEFT JOIN relevant USING (query_id)""")

_MAIN_MEANS = _scored("SELECT system_name, value FROM means WHERE metric = 'MAP' AND k = 1000").replace(
    "FROM qrel_lines", "FROM qrel_lines WHERE file_name = 'qrels/adhoc.qrels'")

REJUDGMENT_IMPACT_SQL = _scored(f"""
, main_means AS ({_MAIN_MEANS}),
places AS (
  SELECT m.system_name, m.value AS value_main, row_number() OVER (ORDER BY round(m.value, 12) DESC, m.system_name) AS place_main,
         a.value AS value_all, row_number() OVER (ORDER BY round(a.value, 12) DESC, a.system_name) AS place_all
  FROM main_means m JOIN means a ON a.system_name = m.system_name AND a.metric = 'MAP' AND a.k = 1000
)
SELECT *, place_main - place_all AS climbed FROM places""")

QUARANTINE_RUN_LINES_SQL = f"""WITH {_PARSED_RUN_LINES},
fields AS (
  SELECT line_id, file_name, line,
         regexp_extract_all(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, '[^ \t]+') AS f
  FROM run_lines
), judged_lines AS (
  SELECT line_id, file_name, line,
         CASE WHEN len(f) < 6 THEN 'missing_field' WHEN len(f) > 6 THEN 'extra_field'
              WHEN NOT regexp_full_match(f[4], '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN 'bad_rank'
              WHEN NOT regexp_full_match(f[5], '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') THEN 'bad_score' END AS reason
  FROM fields WHERE len(f) > 0
)
SELECT * FROM judged_lines WHERE reason IS NOT NULL"""

# Query name -> SQL, for the queries this module states.
REFERENCE_SQL = {
    "read_run": READ_RUN_SQL,
    "load_runs": LOAD_RUNS_SQL,
    "coerce_run": COERCE_RUN_SQL,
    "drop_invalid_rows": DROP_INVALID_ROWS_SQL,
    "read_qrels": READ_QRELS_SQL,
    "normalize_qrels": NORMALIZE_QRELS_SQL,
    "binarize_relevance": BINARIZE_RELEVANCE_SQL,
    "expected_topics": EXPECTED_TOPICS_SQL,
    "total_relevant": TOTAL_RELEVANT_SQL,
    "rerank_by_score": RERANK_BY_SCORE_SQL,
    "renumber_ranks": RENUMBER_RANKS_SQL,
    "top_k": TOP_K_SQL,
    "sort_runs": SORT_RUNS_SQL,
    "attach_relevance": ATTACH_RELEVANCE_SQL,
    "relevance_distribution": RELEVANCE_DISTRIBUTION_SQL,
    "relevant_retrieved": RELEVANT_RETRIEVED_SQL,
    "topic_preview": TOPIC_PREVIEW_SQL,
    "precision_at_k": PRECISION_AT_K_SQL,
    "gain_precision_at_k": GAIN_PRECISION_AT_K_SQL,
    "average_precision_at_k": AVERAGE_PRECISION_AT_K_SQL,
    "average_precision_retrieved": AVERAGE_PRECISION_RETRIEVED_SQL,
    "dcg_at_k": DCG_AT_K_SQL,
    "ndcg_at_k": NDCG_AT_K_SQL,
    "topic_scores": TOPIC_SCORES_SQL,
    "system_means": SYSTEM_MEANS_SQL,
    "topic_means": TOPIC_MEANS_SQL,
    "leaderboard": LEADERBOARD_SQL,
    "best_map_system": BEST_MAP_SYSTEM_SQL,
    "metric_scores": METRIC_SCORES_SQL,
    "per_topic_scores": PER_TOPIC_SCORES_SQL,
    "metric_comparison": METRIC_COMPARISON_SQL,
    "same_depth_comparison": SAME_DEPTH_COMPARISON_SQL,
    "depth_summary": DEPTH_SUMMARY_SQL,
    "score_matrix": SCORE_MATRIX_SQL,
    "combined_scores": COMBINED_SCORES_SQL,
    "paired_scores": PAIRED_SCORES_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "rank_start_check": RANK_START_CHECK_SQL,
    "find_duplicates": FIND_DUPLICATES_SQL,
    "doc_counts": DOC_COUNTS_SQL,
    "short_lists": SHORT_LISTS_SQL,
    "incomplete_runs": INCOMPLETE_RUNS_SQL,
    "drop_noisy_runs": DROP_NOISY_RUNS_SQL,
    "unknown_topics": UNKNOWN_TOPICS_SQL,
    "malformed_topics": MALFORMED_TOPICS_SQL,
    "inspect_runs": INSPECT_RUNS_SQL,
    "load_report": LOAD_REPORT_SQL,
    "load_backup_run": LOAD_BACKUP_RUN_SQL,
    "fuse_runs": FUSE_RUNS_SQL,
    "assessment_pool": ASSESSMENT_POOL_SQL,
    "pool_overlap": POOL_OVERLAP_SQL,
    "recall_precision_curve": RECALL_PRECISION_CURVE_SQL,
    "scores_at_depths": SCORES_AT_DEPTHS_SQL,
    "leaderboard_stability": LEADERBOARD_STABILITY_SQL,
    "topic_difficulty_report": TOPIC_DIFFICULTY_REPORT_SQL,
    "rejudgment_impact": REJUDGMENT_IMPACT_SQL,
    "quarantine_run_lines": QUARANTINE_RUN_LINES_SQL,
}
