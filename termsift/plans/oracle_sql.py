"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant runs over the input tables registered as views under their own
names and is compared with the Spark query in the tests.  Doubles are rounded
to six places after all sums, as the queries round them.
"""

from __future__ import annotations

# The word-run pattern of termsift.functions.text, in RE2 syntax.
WORD_RUN_RE = r"[ \t\x0B\f]*([\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*)[ \t\x0B\f]*"


def _terms(text: str) -> str:
    """SQL list of the terms of ``text`` (``['']`` when it holds none)."""
    marked = f"regexp_replace({text}, '{WORD_RUN_RE}', chr(10) || '\\1' || chr(10), 'g')"
    return f"string_split_regex(trim({marked}, chr(13) || chr(10)), '[\\r\\n]+')"


CORPUS_CTES = f"""
versions AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC NULLS LAST, file_id DESC) AS rn,
         count(*) OVER (PARTITION BY path) AS n_versions
  FROM source_files
),
current_all AS (
  SELECT file_id, path, base_name, modified_at, n_versions,
         (starts_with(base_name, '_') OR starts_with(base_name, '.')) AS hidden
  FROM versions WHERE rn = 1
),
current_files AS (SELECT file_id, path, base_name FROM current_all WHERE NOT hidden),
lines AS (
  SELECT file_id, byte_offset, any_value(line) AS line FROM file_lines
  WHERE line IS NOT NULL GROUP BY file_id, byte_offset
),
cut AS (
  SELECT c.base_name AS doc_id, c.path, l.byte_offset,
         string_split(CASE WHEN l.byte_offset = 0 AND starts_with(l.line, chr(65279))
                           THEN substr(l.line, 2) ELSE l.line END, chr(13)) AS parts
  FROM lines l JOIN current_files c USING (file_id)
),
kept AS (
  SELECT doc_id, path, byte_offset,
         CASE WHEN len(parts) > 1 AND parts[len(parts)] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS parts
  FROM cut
),
corpus AS (
  SELECT doc_id, path, byte_offset, CAST(unnest(range(len(parts))) AS INTEGER) AS piece, unnest(parts) AS text
  FROM kept
),
split AS (SELECT doc_id, path, byte_offset, piece, {_terms('text')} AS terms FROM corpus),
tokens_all AS (
  SELECT doc_id, path, byte_offset, piece, CAST(unnest(range(len(terms))) AS INTEGER) AS pos, unnest(terms) AS term
  FROM split
),
tokens AS (SELECT * FROM tokens_all WHERE term <> ''),
counts AS (SELECT term, doc_id, count(*) AS n FROM tokens GROUP BY term, doc_id),
folded_counts AS (SELECT lower(term) AS term, doc_id, count(*) AS n FROM tokens GROUP BY 1, 2),
n_files AS (SELECT count(*) AS n FROM current_files),
dfreq AS (SELECT term, count(*) AS df FROM folded_counts GROUP BY term),
idx AS (
  SELECT c.term, c.doc_id, (1 + log10(c.n)) * log10(1 + (SELECT n FROM n_files) / d.df) AS tfidf
  FROM folded_counts c JOIN dfreq d USING (term)
)"""

DOCUMENT_CTES = f"""
dtokens AS (
  SELECT doc_id, unnest({_terms('text')}) AS term FROM documents
),
dcounts AS (SELECT term, doc_id, count(*) AS n FROM dtokens WHERE term <> '' GROUP BY 1, 2),
dfolded AS (SELECT lower(term) AS term, doc_id, count(*) AS n FROM dtokens WHERE term <> '' GROUP BY 1, 2),
ddf AS (SELECT term, count(*) AS df FROM dfolded GROUP BY term),
didx AS (
  SELECT c.term, c.doc_id,
         (1 + log10(c.n)) * log10(1 + (SELECT count(DISTINCT doc_id) FROM documents) / d.df) AS tfidf
  FROM dfolded c JOIN ddf d USING (term)
)"""


def _query(pieces: list[str], name: str = "q") -> str:
    rows = ", ".join(f"({i}, '{p}')" for i, p in enumerate(pieces))
    return f"{name} AS (SELECT * FROM (VALUES {rows}) AS t(occurrence, query_term))"


def _ranked(index: str, pieces: list[str], limit: int | None = None, key: str = "score") -> str:
    cut = f"WHERE position <= {limit}" if limit else ""
    return f""",
{_query(pieces)},
scores AS (
  SELECT i.doc_id, list_reduce(list_sort(list(i.tfidf)), lambda a, b: a + b) AS score
  FROM q JOIN {index} i ON i.term = lower(q.query_term) GROUP BY 1
),
ranked AS (
  SELECT row_number() OVER (ORDER BY {key} DESC, doc_id) AS position, doc_id, round(score, 6) AS score
  FROM scores
)
SELECT position, doc_id, score FROM ranked {cut}"""


# Pieces of the default search terms of the file-corpus queries.
CORPUS_PIECES = ["Tamove", "elmï", "renta", "pra", "tamove"]

READ_CORPUS = f"WITH {CORPUS_CTES} SELECT doc_id, path, byte_offset, piece, text FROM corpus"
TOKENIZE_LINES = f"WITH {CORPUS_CTES} SELECT doc_id, path, byte_offset, piece, pos, term FROM tokens"
FOLD_CASE_TOKENS = f"WITH {CORPUS_CTES} SELECT doc_id, path, byte_offset, piece, pos, lower(term) AS term FROM tokens"
DOC_WORD_COUNT_JOB = f"WITH {CORPUS_CTES} SELECT term, doc_id, n FROM counts"
TERM_FREQUENCY_JOB = f"WITH {CORPUS_CTES} SELECT term, doc_id, round(1 + log10(n), 6) AS tf FROM counts"
FOLDED_WORD_COUNT = f"WITH {CORPUS_CTES} SELECT term, doc_id, n FROM folded_counts"
TFIDF_INDEX_JOB = f"WITH {CORPUS_CTES} SELECT term, doc_id, round(tfidf, 6) AS tfidf FROM idx"
DOCUMENT_FREQUENCY = f"WITH {CORPUS_CTES} SELECT term, df FROM dfreq"
INVERSE_DOCUMENT_FREQUENCY = (
    f"WITH {CORPUS_CTES} SELECT term, df, round(log10(1 + (SELECT n FROM n_files) / df), 6) AS idf FROM dfreq"
)
POSTING_LISTS = f"""WITH {CORPUS_CTES}
SELECT term, list({{'doc_id': doc_id, 'tf': round(1 + log10(n), 6)}} ORDER BY doc_id) AS postings
FROM folded_counts GROUP BY term"""
VOCABULARY_STATS = f"""WITH {CORPUS_CTES},
forms AS (SELECT lower(term) AS term, count(DISTINCT term) AS n_forms FROM counts GROUP BY 1)
SELECT f.term, count(*) AS df, sum(f.n) AS cf,
       round(log10(1 + (SELECT n FROM n_files) / count(*)), 6) AS idf, any_value(fo.n_forms) AS n_forms
FROM folded_counts f JOIN forms fo USING (term) GROUP BY f.term"""
CORPUS_SIZE = f"""WITH {CORPUS_CTES}
SELECT count(*) AS n_files, count(DISTINCT base_name) AS n_docs FROM current_files"""
RESOLVE_FILE_VERSIONS = f"""WITH {CORPUS_CTES}
SELECT path, file_id, base_name, modified_at, n_versions, hidden FROM current_all"""
MATCH_TERMS = f"""WITH {CORPUS_CTES}, {_query(CORPUS_PIECES)}
SELECT q.occurrence, q.query_term, i.term, i.doc_id, round(i.tfidf, 6) AS tfidf
FROM q JOIN idx i ON i.term = lower(q.query_term)"""
SEARCH_INDEX = f"""WITH {CORPUS_CTES}, {_query(CORPUS_PIECES)}
SELECT i.doc_id, round(sum(i.tfidf), 6) AS score FROM q JOIN idx i ON i.term = lower(q.query_term) GROUP BY 1"""
RANKED_SEARCH_JOB = f"WITH {CORPUS_CTES} {_ranked('idx', CORPUS_PIECES)}"
TOP_K_SEARCH = f"WITH {CORPUS_CTES} {_ranked('idx', CORPUS_PIECES, 10)}"
SEARCH_RESULT_SNIPPETS = f"""WITH ranking AS (WITH {CORPUS_CTES} {_ranked('idx', ['Sto', 'dra', 'sto'], key='round(score, 9)')}),
{CORPUS_CTES},
hits AS (
  SELECT doc_id, path, byte_offset, piece, count(DISTINCT lower(term)) AS n_hits
  FROM tokens WHERE lower(term) IN ('sto', 'dra') GROUP BY ALL
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY n_hits DESC, path, byte_offset, piece) AS place FROM hits
)
SELECT r.position, doc_id, r.score, path, byte_offset, piece, p.n_hits, c.text AS snippet
FROM ranking r JOIN placed p USING (doc_id) JOIN corpus c USING (doc_id, path, byte_offset, piece) WHERE place = 1"""
TERM_POSTINGS_LOOKUP = f"""WITH {CORPUS_CTES}
SELECT row_number() OVER (ORDER BY tfidf DESC, doc_id) AS position, doc_id, round(tfidf, 6) AS tfidf
FROM idx WHERE term = 'tamove'"""

TFIDF_DOCUMENTS_TABLE = f"WITH {DOCUMENT_CTES} SELECT term, doc_id, round(tfidf, 6) AS tfidf FROM didx"
DOC_WORD_COUNT_DOCUMENTS = f"WITH {DOCUMENT_CTES} SELECT term, doc_id, n FROM dcounts"
RANKED_SEARCH_DOCUMENTS = f"WITH {DOCUMENT_CTES} {_ranked('didx', ['the', 'für', 'avec', 'avec'])}"
RANKED_SEARCH_DOCUMENTS_K = f"""WITH langs AS (SELECT doc_id, min(lang) AS lang FROM documents GROUP BY 1),
placed AS (
  SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY position) AS position, doc_id, score
  FROM (WITH {DOCUMENT_CTES} {_ranked('didx', ['the', 'für', 'avec', 'avec'], key='round(score, 9)')}) JOIN langs USING (doc_id))
SELECT lang, position, doc_id, score FROM placed WHERE position <= 10"""
SEARCH_DOCUMENTS_TABLE = f"WITH {DOCUMENT_CTES} {_ranked('didx', ['Avec', 'der', 'und', 'the'])}"


# ---- stored runs, search log, judgments -----------------------------------------

_WS = r"[ \t\n\x0B\f\r]"
_NWS = r"[^ \t\n\x0B\f\r]"
KEY_VALUE_RE = r"(?s)^(.*" + _NWS + ")" + _WS + "+(" + _NWS + "+)$"
LAST_SEPARATOR_RE = r"(?s)^(.*)#####(.*)$"
STAGED_KEY_RE = r"(?s)^(.*)#####([0-9]+)$"
STAGED_LINE_RE = r"(?s)^(.*)\t(" + _NWS + "+)$"
NUMBER_RE = r"^(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)$"

STORED_CTES = f"""
rec_lines AS (
  SELECT path, line_no, any_value(run_id) AS run_id, any_value(kind) AS kind, any_value(line) AS line
  FROM stored_records GROUP BY path, line_no
),
post_split AS (
  SELECT run_id, kind, path, line_no, line,
         regexp_extract(line, '{KEY_VALUE_RE}', 1) AS k, regexp_extract(line, '{KEY_VALUE_RE}', 2) AS raw
  FROM rec_lines WHERE kind IN ('counts', 'tf', 'index')
),
post_parsed AS (
  SELECT *, regexp_extract(k, '{LAST_SEPARATOR_RE}', 1) AS term, regexp_extract(k, '{LAST_SEPARATOR_RE}', 2) AS doc_id
  FROM post_split
),
postings AS (
  SELECT run_id, kind, path, line_no, term, doc_id, TRY_CAST(raw AS DOUBLE) AS value
  FROM post_parsed WHERE doc_id <> '' AND regexp_matches(raw, '{NUMBER_RE}')
),
staged_split AS (
  SELECT run_id, kind, path, line_no, line,
         regexp_extract(line, '{STAGED_LINE_RE}', 1) AS k, regexp_extract(line, '{STAGED_LINE_RE}', 2) AS raw
  FROM rec_lines WHERE kind = 'staged_tf'
),
staged_keyed AS (
  SELECT *, regexp_extract(k, '{STAGED_KEY_RE}', 1) AS rest,
         TRY_CAST(nullif(regexp_extract(k, '{STAGED_KEY_RE}', 2), '') AS BIGINT) AS n_docs
  FROM staged_split
),
staged_parsed AS (
  SELECT *, regexp_extract(rest, '{LAST_SEPARATOR_RE}', 1) AS term,
         CASE WHEN n_docs IS NULL THEN '' ELSE regexp_extract(rest, '{LAST_SEPARATOR_RE}', 2) END AS doc_id
  FROM staged_keyed
),
staged AS (
  SELECT run_id, path, line_no, term, doc_id, n_docs, TRY_CAST(raw AS DOUBLE) AS tf
  FROM staged_parsed WHERE doc_id <> '' AND regexp_matches(raw, '{NUMBER_RE}')
),
score_parsed AS (
  SELECT run_id, kind, path, line_no, line,
         regexp_extract(line, '{KEY_VALUE_RE}', 1) AS doc_id, regexp_extract(line, '{KEY_VALUE_RE}', 2) AS raw
  FROM rec_lines WHERE kind IN ('scores', 'ranking')
),
scores AS (
  SELECT run_id, kind, path, line_no,
         CASE WHEN ok THEN doc_id END AS doc_id, CASE WHEN ok THEN TRY_CAST(raw AS DOUBLE) END AS score, ok
  FROM (SELECT *, doc_id <> '' AND regexp_matches(raw, '{NUMBER_RE}') AS ok FROM score_parsed)
),
checked AS (
  SELECT run_id, kind, path, line_no, line,
         CASE WHEN regexp_matches(line, '^{_WS}*$') THEN 'blank'
              WHEN doc_id = '' THEN 'layout'
              WHEN NOT (CASE WHEN kind = 'counts' THEN regexp_matches(raw, '^[0-9]+$')
                             ELSE regexp_matches(raw, '{NUMBER_RE}') END) THEN 'number'
              WHEN NOT isfinite(TRY_CAST(raw AS DOUBLE)) THEN 'nonfinite' END AS reason
  FROM (SELECT run_id, kind, path, line_no, line, doc_id, raw FROM post_parsed
        UNION ALL SELECT run_id, kind, path, line_no, line, doc_id, raw FROM staged_parsed
        UNION ALL SELECT run_id, kind, path, line_no, line, doc_id, raw FROM score_parsed)
),
index_runs AS (SELECT DISTINCT run_id FROM stored_records WHERE kind = 'index'),
first_index AS (SELECT min(run_id) AS run_id FROM index_runs),
second_index AS (SELECT min(run_id) AS run_id FROM index_runs WHERE run_id > (SELECT run_id FROM first_index))"""

STORED_PIECES = ["Tamove", "elmï", "pra", "renta", "tamove"]

READ_POSTINGS = f"WITH {STORED_CTES} SELECT run_id, kind, path, line_no, term, doc_id, value FROM postings"
READ_STAGED_TF = f"WITH {STORED_CTES} SELECT run_id, path, line_no, term, doc_id, n_docs, tf FROM staged"
READ_SCORES = f"WITH {STORED_CTES} SELECT run_id, kind, path, line_no, doc_id, score, ok FROM scores"
RANK_JOB = f"""WITH {STORED_CTES}
SELECT row_number() OVER (ORDER BY score DESC, doc_id) AS position, doc_id, score FROM scores
WHERE ok AND run_id = (SELECT min(run_id) FROM stored_records WHERE kind = 'scores')"""
VALIDATE_STORED_RECORDS = (
    f"WITH {STORED_CTES} SELECT run_id, kind, path, line_no, line, reason FROM checked WHERE reason IS NOT NULL"
)
SEARCH_JOB = f"""WITH {STORED_CTES}, {_query(STORED_PIECES)}
SELECT p.doc_id, round(sum(p.value), 6) AS score
FROM q JOIN postings p ON lower(p.term) = lower(q.query_term)
WHERE p.run_id = (SELECT run_id FROM first_index) AND p.kind = 'index'
GROUP BY p.doc_id"""
WEIGHT_POSTINGS = f"""WITH {STORED_CTES},
run AS (SELECT * FROM staged WHERE run_id = (SELECT min(run_id) FROM stored_records WHERE kind = 'staged_tf')),
latest AS (
  SELECT term, doc_id, n_docs, tf FROM (
    SELECT *, row_number() OVER (PARTITION BY term, doc_id ORDER BY path DESC, line_no DESC) AS rn FROM run)
  WHERE rn = 1
),
d AS (SELECT term, count(*) AS df FROM latest GROUP BY term)
SELECT term, doc_id, round(tf * log10(1 + n_docs / df), 6) AS tfidf FROM latest JOIN d USING (term)"""
INDEX_FROM_STORED_COUNTS = f"""WITH {STORED_CTES},
run AS (
  SELECT lower(term) AS term, doc_id, sum(CAST(value AS BIGINT)) AS n FROM postings
  WHERE run_id = (SELECT min(run_id) FROM stored_records WHERE kind = 'counts') AND kind = 'counts'
    AND isfinite(value) AND value >= 1 AND value = floor(value)
  GROUP BY 1, 2
),
d AS (SELECT term, count(*) AS df FROM run GROUP BY term),
nd AS (SELECT count(DISTINCT doc_id) AS n FROM run)
SELECT term, doc_id, round((1 + log10(n)) * log10(1 + (SELECT n FROM nd) / df), 6) AS tfidf FROM run JOIN d USING (term)"""
COMPARE_INDEX_RUNS = f"""WITH {STORED_CTES},
ranked AS (
  SELECT run_id, term, doc_id, value,
         row_number() OVER (PARTITION BY run_id, term, doc_id ORDER BY path DESC, line_no DESC) AS rn
  FROM postings WHERE kind = 'index'
),
a AS (SELECT term, doc_id, value AS weight_a FROM ranked WHERE rn = 1 AND run_id = (SELECT run_id FROM first_index)),
b AS (SELECT term, doc_id, value AS weight_b FROM ranked WHERE rn = 1 AND run_id = (SELECT run_id FROM second_index)),
j AS (
  SELECT coalesce(a.term, b.term) AS term, coalesce(a.doc_id, b.doc_id) AS doc_id, weight_a, weight_b
  FROM a FULL OUTER JOIN b ON a.term = b.term AND a.doc_id = b.doc_id
),
c AS (
  SELECT *, CASE WHEN weight_a IS NULL THEN 'added' WHEN weight_b IS NULL THEN 'removed'
                 WHEN weight_a = weight_b THEN NULL
                 WHEN NOT isfinite(weight_a) OR NOT isfinite(weight_b) THEN 'changed'
                 WHEN abs(weight_a - weight_b) > 1e-9 * greatest(abs(weight_a), abs(weight_b)) THEN 'changed' END AS change
  FROM j
)
SELECT term, doc_id, change, round(weight_a, 6) AS weight_a, round(weight_b, 6) AS weight_b FROM c WHERE change IS NOT NULL"""
STORED_INDEX_TERM_STATS = f"""WITH {STORED_CTES}
SELECT lower(term) AS term, count(*) AS n_postings, count(DISTINCT doc_id) AS n_docs,
       round(min(CASE WHEN isfinite(value) THEN value END), 6) AS min_weight,
       round(max(CASE WHEN isfinite(value) THEN value END), 6) AS max_weight,
       count(DISTINCT term) AS n_forms
FROM postings WHERE run_id = (SELECT run_id FROM first_index) AND kind = 'index' GROUP BY 1"""
STORED_RUN_SUMMARY = f"""WITH {STORED_CTES},
sizes AS (
  SELECT run_id, any_value(kind) AS kind, count(*) AS n_lines, count(DISTINCT path) AS n_parts
  FROM rec_lines GROUP BY run_id
),
bad AS (SELECT run_id, count(*) AS n_bad FROM checked WHERE reason IS NOT NULL GROUP BY run_id),
cov AS (
  SELECT run_id, count(DISTINCT term) AS n_terms, count(DISTINCT doc_id) AS n_docs FROM (
    SELECT run_id, term, doc_id FROM postings
    UNION ALL SELECT run_id, term, doc_id FROM staged
    UNION ALL SELECT run_id, NULL, doc_id FROM scores WHERE ok)
  GROUP BY run_id
)
SELECT s.run_id, s.kind, s.n_lines, coalesce(b.n_bad, 0) AS n_bad, s.n_parts,
       CASE WHEN s.kind IN ('scores', 'ranking') THEN NULL ELSE coalesce(c.n_terms, 0) END AS n_terms,
       coalesce(c.n_docs, 0) AS n_docs
FROM sizes s LEFT JOIN bad b USING (run_id) LEFT JOIN cov c USING (run_id)"""
VERIFY_STORED_RANKING = f"""WITH {STORED_CTES},
ok AS (
  SELECT run_id, path, line_no, doc_id, score, lag(score) OVER (PARTITION BY path ORDER BY line_no) AS prev_score
  FROM scores WHERE ok AND kind = 'ranking'
)
SELECT run_id, path, line_no, doc_id, round(score, 6) AS score, round(prev_score, 6) AS prev_score
FROM ok WHERE prev_score IS NOT NULL AND score > prev_score"""

REQUEST_CTES = """
reqs AS (
  SELECT request_id, any_value(user_id) AS user_id, any_value(run_id) AS run_id, any_value(args) AS args,
         any_value(limit_k) AS limit_k, any_value(sent_at) AS sent_at, any_value(logged_at) AS logged_at
  FROM search_requests GROUP BY request_id
),
req_args AS (SELECT request_id, user_id, run_id, unnest(args) AS arg FROM reqs),
req_pieces AS (
  SELECT request_id, user_id, run_id, piece, lower(piece) AS term
  FROM (SELECT request_id, user_id, run_id, unnest(string_split(arg, ',')) AS piece FROM req_args)
  WHERE piece <> ''
)"""

BATCH_CTES = f"""{STORED_CTES}, {REQUEST_CTES},
req_scores AS (
  SELECT r.request_id, p.doc_id, list_reduce(list_sort(list(p.value)), lambda a, b: a + b) AS score
  FROM req_pieces r JOIN postings p ON p.kind = 'index' AND p.run_id = r.run_id AND lower(p.term) = r.term
  GROUP BY 1, 2
),
req_ranked AS (
  SELECT request_id, doc_id, score,
         row_number() OVER (PARTITION BY request_id ORDER BY score DESC, doc_id) AS position
  FROM req_scores
),
batch AS (
  SELECT x.request_id, x.doc_id, x.score, x.position FROM req_ranked x JOIN reqs USING (request_id)
  WHERE reqs.limit_k IS NULL OR x.position <= reqs.limit_k
),
jud AS (
  SELECT judgment_id, any_value(request_id) AS request_id, any_value(base_name) AS base_name,
         any_value(grade) AS grade, any_value(judge_id) AS judge_id, any_value(judged_at) AS judged_at
  FROM judgments GROUP BY judgment_id
),
counted AS (
  SELECT request_id, base_name, judge_id, grade FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, base_name, judge_id
                                 ORDER BY judged_at DESC, judgment_id DESC) AS rn FROM jud)
  WHERE rn = 1 AND grade IS NOT NULL
),
consensus AS (
  SELECT request_id, base_name, avg(grade) AS grade, count(*) AS n_judges FROM counted GROUP BY 1, 2
),
top10 AS (SELECT * FROM req_ranked WHERE position <= 10)"""

BATCH_SEARCH_REQUESTS = (
    f"WITH {BATCH_CTES} SELECT request_id, doc_id, round(score, 6) AS score, position FROM batch"
)
ZERO_RESULT_REQUESTS = f"""WITH {BATCH_CTES}
SELECT r.request_id, r.run_id,
       CASE WHEN r.request_id NOT IN (SELECT request_id FROM req_pieces) THEN 'no_terms'
            WHEN r.run_id NOT IN (SELECT run_id FROM index_runs) THEN 'no_index'
            ELSE 'no_match' END AS reason
FROM reqs r WHERE r.request_id NOT IN (SELECT request_id FROM batch)"""
QUERY_TERM_POPULARITY = f"""WITH {REQUEST_CTES}
SELECT term, count(*) AS n_occurrences, count(DISTINCT request_id) AS n_requests, count(DISTINCT user_id) AS n_users
FROM req_pieces GROUP BY term"""
FREQUENT_QUERIES = f"""WITH {REQUEST_CTES},
bags AS (SELECT request_id, list_sort(list(term)) AS terms FROM req_pieces GROUP BY request_id)
SELECT b.terms, count(*) AS n_requests, count(DISTINCT r.user_id) AS n_users, min(r.sent_at) AS first_sent
FROM bags b JOIN reqs r USING (request_id) GROUP BY b.terms"""
REQUESTS_PER_HOUR = f"""WITH {REQUEST_CTES}
SELECT to_timestamp((epoch_us(sent_at) // 3600000000) * 3600) AS hour, count(*) AS n_requests,
       count(DISTINCT user_id) AS n_users, count(*) FILTER (WHERE user_id IS NULL) AS n_anonymous,
       count(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(sent_at) > 3600000000) AS n_late
FROM reqs GROUP BY 1"""
USER_SEARCH_ACTIVITY = f"""WITH {REQUEST_CTES},
t AS (SELECT user_id, count(DISTINCT term) AS n_terms FROM req_pieces WHERE user_id IS NOT NULL GROUP BY 1)
SELECT r.user_id, count(*) AS n_requests, min(sent_at) AS first_sent, max(sent_at) AS last_sent,
       coalesce(any_value(t.n_terms), 0) AS n_terms, count(DISTINCT run_id) AS n_runs
FROM reqs r LEFT JOIN t USING (user_id) WHERE r.user_id IS NOT NULL GROUP BY r.user_id"""
CONSENSUS_GRADES = f"""WITH {BATCH_CTES}
SELECT request_id, base_name, round(grade, 6) AS grade, n_judges FROM consensus"""
JUDGMENT_AGREEMENT = f"""WITH {BATCH_CTES}
SELECT request_id, base_name, count(*) AS n_judges, min(grade) AS min_grade, max(grade) AS max_grade,
       max(grade) - min(grade) AS spread, max(grade) = min(grade) AS agree
FROM counted GROUP BY 1, 2 HAVING count(*) >= 2"""
PRECISION_AT_10 = f"""WITH {BATCH_CTES},
per AS (
  SELECT t.request_id, count(*) AS n_results, count(*) FILTER (WHERE c.grade >= 2) AS n_relevant
  FROM top10 t LEFT JOIN consensus c ON c.request_id = t.request_id AND c.base_name = t.doc_id
  GROUP BY 1
)
SELECT j.request_id, coalesce(p.n_results, 0) AS n_results, coalesce(p.n_relevant, 0) AS n_relevant,
       round(coalesce(p.n_relevant, 0) / 10.0, 6) AS precision
FROM (SELECT DISTINCT request_id FROM consensus) j LEFT JOIN per p USING (request_id)"""
NDCG_AT_10 = f"""WITH {BATCH_CTES},
dcg AS (
  SELECT t.request_id, sum((pow(2.0, coalesce(c.grade, 0)) - 1) / log2(t.position + 1)) AS dcg
  FROM top10 t LEFT JOIN consensus c ON c.request_id = t.request_id AND c.base_name = t.doc_id
  GROUP BY 1
),
ideal AS (
  SELECT request_id, sum((pow(2.0, grade) - 1) / log2(i + 1)) AS idcg FROM (
    SELECT request_id, grade, row_number() OVER (PARTITION BY request_id ORDER BY grade DESC) AS i FROM consensus)
  WHERE i <= 10 GROUP BY 1
)
SELECT i.request_id, round(coalesce(d.dcg, 0), 6) AS dcg, round(i.idcg, 6) AS idcg,
       round(CASE WHEN i.idcg > 0 THEN coalesce(d.dcg, 0) / i.idcg END, 6) AS ndcg
FROM ideal i LEFT JOIN dcg d USING (request_id)"""


# ---- corpus analysis -----------------------------------------------------------

DOCUMENT_LENGTHS = f"""WITH {CORPUS_CTES},
f AS (SELECT base_name AS doc_id, count(*) AS n_files FROM current_files GROUP BY 1),
l AS (SELECT doc_id, count(*) AS n_lines FROM corpus GROUP BY 1),
t AS (SELECT doc_id, sum(n) AS n_tokens, count(*) AS n_terms FROM folded_counts GROUP BY 1)
SELECT f.doc_id, n_files, coalesce(n_lines, 0) AS n_lines, coalesce(n_tokens, 0) AS n_tokens,
       coalesce(n_terms, 0) AS n_terms
FROM f LEFT JOIN l USING (doc_id) LEFT JOIN t USING (doc_id)"""
TOP_TERMS_PER_DOCUMENT = f"""WITH {CORPUS_CTES}
SELECT doc_id, CAST(r AS INTEGER) AS rank, term, round(tfidf, 6) AS tfidf FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY tfidf DESC, term) AS r FROM idx)
WHERE r <= 10"""
DOCUMENT_VECTOR_NORMS = f"""WITH {CORPUS_CTES}
SELECT doc_id, count(*) AS n_terms, round(sqrt(sum(tfidf * tfidf)), 6) AS norm FROM idx GROUP BY doc_id"""

NORM_CTES = """,
norms AS (SELECT doc_id, sqrt(sum(tfidf * tfidf)) AS norm FROM idx GROUP BY doc_id),
dots AS (
  SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, sum(a.tfidf * b.tfidf) AS dot
  FROM idx a JOIN idx b ON a.term = b.term AND a.doc_id < b.doc_id GROUP BY 1, 2
),
cosines AS (
  SELECT doc_a, doc_b, dot / (na.norm * nb.norm) AS cosine
  FROM dots JOIN norms na ON na.doc_id = doc_a JOIN norms nb ON nb.doc_id = doc_b
)"""


def similar_documents_sql(threshold: float) -> str:
    """Pairs with cosine at least ``threshold``, by comparing every pair."""
    return f"""WITH {CORPUS_CTES} {NORM_CTES}
SELECT doc_a, doc_b, round(cosine, 6) AS cosine FROM cosines WHERE cosine >= {threshold}"""


SIMILAR_DOCUMENTS = similar_documents_sql(0.8)
MORE_LIKE_THIS = f"""WITH {CORPUS_CTES},
norms AS (SELECT doc_id, sqrt(sum(tfidf * tfidf)) AS norm FROM idx GROUP BY doc_id),
target AS (SELECT min(base_name) AS doc_id FROM current_files),
q AS (SELECT term, tfidf FROM idx WHERE doc_id = (SELECT doc_id FROM target)),
c AS (
  SELECT i.doc_id, sum(i.tfidf * q.tfidf) / (any_value(n.norm) * (SELECT norm FROM norms WHERE doc_id = (SELECT doc_id FROM target))) AS cosine
  FROM idx i JOIN q USING (term) JOIN norms n ON n.doc_id = i.doc_id
  WHERE i.doc_id <> (SELECT doc_id FROM target) GROUP BY i.doc_id
)
SELECT position, doc_id, cosine FROM (
  SELECT row_number() OVER (ORDER BY round(cosine, 9) DESC, doc_id) AS position, doc_id, round(cosine, 6) AS cosine FROM c)
WHERE position <= 20"""
DUPLICATE_DOCUMENTS = f"""WITH {CORPUS_CTES},
sig AS (
  SELECT f.base_name AS doc_id, coalesce(s.sig, '') AS sig
  FROM (SELECT DISTINCT base_name FROM current_files) f
  LEFT JOIN (SELECT doc_id, string_agg(term || chr(1) || n, chr(2) ORDER BY term) AS sig FROM folded_counts GROUP BY 1) s
  ON s.doc_id = f.base_name
),
g AS (SELECT sig, min(doc_id) AS group_id, count(*) AS group_size FROM sig GROUP BY sig HAVING count(*) >= 2)
SELECT s.doc_id, g.group_id, g.group_size FROM sig s JOIN g USING (sig)"""
STOP_TERM_CANDIDATES = f"""WITH {CORPUS_CTES},
nd AS (SELECT count(DISTINCT base_name) AS n FROM current_files)
SELECT term, df, round(df / (SELECT n FROM nd), 6) AS doc_share FROM dfreq WHERE df >= 0.5 * (SELECT n FROM nd)"""
CASE_VARIANTS = f"""WITH {CORPUS_CTES},
tot AS (SELECT term, sum(n) AS total FROM counts GROUP BY term)
SELECT lower(term) AS term, list(term ORDER BY total DESC, term) AS forms, list(total ORDER BY total DESC, term) AS totals
FROM tot GROUP BY lower(term) HAVING count(*) >= 2"""
PUNCTUATION_TERMS = f"""WITH {CORPUS_CTES}
SELECT term, CAST(length(term) AS INTEGER) AS n_chars, count(*) AS df, sum(n) AS cf
FROM folded_counts WHERE NOT regexp_matches(term, '[\\p{{L}}\\p{{Nd}}_]') GROUP BY term"""
HAPAX_TERMS = f"""WITH {CORPUS_CTES},
once AS (SELECT term FROM folded_counts GROUP BY term HAVING sum(n) = 1)
SELECT doc_id, count(*) AS n_hapax, min(term) AS example FROM folded_counts JOIN once USING (term) GROUP BY doc_id"""
DUPLICATE_BASE_NAMES = f"""WITH {CORPUS_CTES}
SELECT base_name, count(*) AS n_files, list(path ORDER BY path) AS paths FROM current_files
GROUP BY base_name HAVING count(*) >= 2"""
CORPUS_PROFILE = f"""WITH {CORPUS_CTES},
listed AS (SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory, count(*) AS n_listed FROM source_files GROUP BY 1),
cur AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory, count(*) AS n_current,
         count(*) FILTER (WHERE hidden) AS n_hidden,
         count(*) FILTER (WHERE NOT hidden AND file_id NOT IN (SELECT file_id FROM file_lines)) AS n_empty
  FROM current_all GROUP BY 1
),
nl AS (SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory, count(*) AS n_lines FROM corpus GROUP BY 1),
nt AS (SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory, count(*) AS n_tokens FROM tokens GROUP BY 1)
SELECT directory, n_listed, coalesce(n_current, 0) AS n_current, coalesce(n_hidden, 0) AS n_hidden,
       coalesce(n_empty, 0) AS n_empty, coalesce(n_lines, 0) AS n_lines, coalesce(n_tokens, 0) AS n_tokens
FROM listed LEFT JOIN cur USING (directory) LEFT JOIN nl USING (directory) LEFT JOIN nt USING (directory)"""


def term_cooccurrence_sql(min_docs: int) -> str:
    """Term pairs held together by at least ``min_docs`` documents, by a full self-join."""
    return f"""WITH {CORPUS_CTES},
pairs AS (
  SELECT a.term AS term_a, b.term AS term_b, count(*) AS n_docs
  FROM folded_counts a JOIN folded_counts b ON a.doc_id = b.doc_id AND a.term < b.term
  GROUP BY 1, 2 HAVING count(*) >= {min_docs}
)
SELECT term_a, term_b, n_docs, round(n_docs / (da.df + db.df - n_docs), 6) AS jaccard
FROM pairs JOIN dfreq da ON da.term = term_a JOIN dfreq db ON db.term = term_b"""


TERM_COOCCURRENCE = term_cooccurrence_sql(50)


# ---- text export ---------------------------------------------------------------

_EXPORTABLE = (
    "NOT (starts_with(doc_id, '#') OR regexp_matches(doc_id, '" + _WS + "$') OR contains(doc_id, '#####')"
    " OR contains(doc_id, chr(9)) OR contains(doc_id, chr(10)) OR contains(doc_id, chr(13)))"
)
WRITE_POSTINGS = f"WITH {CORPUS_CTES} SELECT term, doc_id, round(tfidf, 6) AS tfidf FROM idx WHERE {_EXPORTABLE}"
WRITE_STAGED_TF = f"""WITH {CORPUS_CTES}
SELECT term, doc_id, (SELECT n FROM n_files) AS n_docs, 1 + log10(n) AS tf FROM folded_counts WHERE {_EXPORTABLE}"""
WRITE_SCORES = f"""WITH {CORPUS_CTES} {_ranked('idx', CORPUS_PIECES)}
""".replace(
    "SELECT position, doc_id, score FROM ranked ",
    "SELECT row_number() OVER (ORDER BY position) AS position, doc_id, score FROM ranked "
    "WHERE NOT (regexp_matches(doc_id, '" + _WS + "$') OR contains(doc_id, chr(10)) OR contains(doc_id, chr(13))) ",
)


# ---- approximate statistics that are computed exactly ---------------------------

APPROX_HEAVY_TERMS = f"""WITH {CORPUS_CTES}
SELECT term, CAST(df AS DOUBLE) AS df_estimate FROM dfreq
WHERE df >= 0.01 * (SELECT count(DISTINCT base_name) FROM current_files)"""
APPROX_SIMILAR_DOCUMENTS = similar_documents_sql(0.9)


# ---- streaming: final results equal the batch results --------------------------

STREAMING_WORD_COUNT = DOC_WORD_COUNT_JOB
STREAMING_INDEX_BUILD = TFIDF_INDEX_JOB
STREAMING_SEARCH_REQUESTS = BATCH_SEARCH_REQUESTS
STREAMING_REQUESTS_PER_HOUR = REQUESTS_PER_HOUR
STREAMING_DEDUP_LINES = """
SELECT file_id, byte_offset, arg_min(line, read_at) AS line, min(read_at) AS read_at
FROM file_lines GROUP BY file_id, byte_offset"""
STREAMING_FILE_ARRIVALS = """
WITH f AS (
  SELECT *, min(modified_at) OVER (PARTITION BY path) AS lowest_time,
         count(*) FILTER (WHERE modified_at IS NULL) OVER (PARTITION BY path) AS n_null
  FROM source_files
)
SELECT to_timestamp((epoch_us(arrived_at) // 3600000000) * 3600) AS hour, count(*) AS n_files,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(modified_at) > 86400000000) AS n_late,
       count(*) FILTER (WHERE modified_at IS NOT NULL AND (n_null > 0 OR modified_at > lowest_time)) AS n_versions
FROM f GROUP BY 1"""

_AS_OF = """(SELECT * FROM source_files WHERE epoch_us(arrived_at) <= (
  SELECT min(epoch_us(arrived_at)) + CAST(floor((max(epoch_us(arrived_at)) - min(epoch_us(arrived_at))) * 0.75) AS BIGINT)
  FROM source_files)) AS source_files"""
INCREMENTAL_INDEX_UPDATE = TFIDF_INDEX_JOB.replace("FROM source_files\n)", "FROM " + _AS_OF + "\n)", 1)
assert INCREMENTAL_INDEX_UPDATE != TFIDF_INDEX_JOB

SEARCH_SESSIONS = """
WITH req AS (SELECT DISTINCT request_id, user_id, args, sent_at FROM search_requests WHERE user_id IS NOT NULL),
args AS (SELECT request_id, unnest(args) AS arg FROM req),
pieces AS (SELECT request_id, unnest(string_split(arg, ',')) AS piece FROM args),
bags AS (SELECT request_id, list(lower(piece) ORDER BY lower(piece)) AS terms FROM pieces WHERE piece <> '' GROUP BY ALL),
pairs AS (
  SELECT req.user_id, req.request_id, sent_at, terms, lag(sent_at) OVER w AS sent_before, lag(terms) OVER w AS terms_before
  FROM req LEFT JOIN bags USING (request_id) WINDOW w AS (PARTITION BY user_id ORDER BY sent_at, request_id)),
marked AS (SELECT *, sent_before IS NULL OR sent_at - sent_before > INTERVAL 30 MINUTE AS starts FROM pairs),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY sent_at, request_id) AS session FROM marked)
SELECT user_id, session::BIGINT AS session, min(sent_at) AS started, max(sent_at) AS ended, count(*) AS n_requests,
  count(*) FILTER (NOT starts AND terms <> terms_before AND list_has_any(terms, terms_before)) AS n_rephrased
FROM numbered GROUP BY user_id, session
"""


# ---- phrases, boolean searches, completion, history ---------------------------------

_WORD = r"[\p{L}\p{Nd}_]"
PHRASE_SEARCH = f"""WITH {CORPUS_CTES},
low AS (SELECT doc_id, path, byte_offset, piece, pos, lower(term) AS term FROM tokens),
found AS (
  SELECT 'Tamove irmi' AS phrase, a.doc_id FROM low a JOIN low b USING (doc_id, path, byte_offset, piece)
  WHERE b.pos = a.pos + 1 AND a.term = 'tamove' AND b.term = 'irmi'
  UNION ALL SELECT 'dra', doc_id FROM low WHERE term = 'dra'
),
n AS (SELECT phrase, doc_id, count(*) AS n FROM found GROUP BY ALL),
df AS (SELECT phrase, count(*) AS df FROM n GROUP BY 1)
SELECT doc_id, round(sum((1 + log10(n)) * log10(1 + (SELECT n FROM n_files) / df)), 6) AS score
FROM n JOIN df USING (phrase) GROUP BY 1"""
BOOLEAN_SEARCH = f"""WITH {CORPUS_CTES},
held AS (
  SELECT doc_id, max(tfidf) FILTER (term = 'sto') AS sto, max(tfidf) FILTER (term = 'bre') AS bre,
         max(tfidf) FILTER (term = 'dra') AS dra FROM idx GROUP BY 1
)
SELECT doc_id, round(coalesce(sto, 0) + coalesce(bre, 0), 6) AS score
FROM held WHERE (sto IS NOT NULL OR bre IS NOT NULL) AND dra IS NULL"""
COMPLETE_SEARCH_WORDS = f"""WITH {CORPUS_CTES},
begun AS (
  SELECT unnest(list_transform(range(1, length(term)), lambda i: substr(term, 1, i))) AS prefix, term, df
  FROM dfreq WHERE regexp_matches(term, '{_WORD}')
)
SELECT prefix, CAST(row_number() OVER (PARTITION BY prefix ORDER BY df DESC, term) AS INTEGER) AS rank, term, df
FROM begun QUALIFY rank <= 10"""
SEARCH_AS_OF = f"""WITH times AS (SELECT DISTINCT date_trunc('day', arrived_at) + INTERVAL 1 DAY AS as_of FROM source_files),
placed AS (
  SELECT as_of, file_id, base_name,
         row_number() OVER (PARTITION BY as_of, path ORDER BY modified_at DESC NULLS LAST, file_id DESC) AS place
  FROM times JOIN source_files ON arrived_at <= as_of
),
valid AS (SELECT * FROM placed WHERE place = 1 AND NOT starts_with(base_name, '_') AND NOT starts_with(base_name, '.')),
n AS (SELECT as_of, count(*) AS n_files FROM valid GROUP BY 1),
once AS (SELECT DISTINCT file_id, byte_offset, line FROM file_lines WHERE line IS NOT NULL),
words AS (SELECT file_id, lower(unnest({_terms('line')})) AS term FROM once),
counts AS (
  SELECT as_of, base_name AS doc_id, term, count(*) AS n FROM words JOIN valid USING (file_id)
  WHERE term IN ('sto', 'dra') GROUP BY ALL
),
df AS (SELECT as_of, term, count(*) AS df FROM counts GROUP BY ALL),
scores AS (
  SELECT as_of, doc_id, sum(if(term = 'sto', 2, 1) * (1 + log10(n)) * log10(1 + n_files / df)) AS score
  FROM counts JOIN df USING (as_of, term) JOIN n USING (as_of) GROUP BY ALL
)
SELECT as_of, row_number() OVER (PARTITION BY as_of ORDER BY round(score, 9) DESC, doc_id) AS position,
       doc_id, round(score, 6) AS score FROM scores"""
FILE_VERSION_CHANGES = """WITH versions AS (
  SELECT path, file_id, lag(file_id) OVER (PARTITION BY path ORDER BY modified_at NULLS FIRST, file_id) AS previous
  FROM source_files WHERE NOT starts_with(base_name, '_') AND NOT starts_with(base_name, '.')
),
once AS (SELECT DISTINCT file_id, byte_offset, line FROM file_lines WHERE line IS NOT NULL),
cut AS (SELECT file_id, string_split(if(byte_offset = 0, ltrim(line, chr(65279)), line), chr(13)) AS p FROM once),
pieces AS (SELECT file_id, unnest(if(len(p) > 1 AND p[-1] = '', p[:-2], p)) AS text FROM cut),
lines AS (SELECT file_id, text, count(*) AS n FROM pieces GROUP BY ALL),
sides AS (
  SELECT v.file_id, text, n AS a, 0 AS b FROM versions v JOIN lines USING (file_id) WHERE previous IS NOT NULL
  UNION ALL SELECT v.file_id, text, 0, n FROM versions v JOIN lines l ON l.file_id = v.previous
),
sums AS (SELECT file_id, sum(a) AS a, sum(b) AS b FROM sides GROUP BY file_id, text)
SELECT path, file_id, previous AS previous_file_id, CAST(coalesce(sum(least(a, b)), 0) AS BIGINT) AS n_same,
       CAST(coalesce(sum(greatest(a - b, 0)), 0) AS BIGINT) AS n_added, CAST(coalesce(sum(greatest(b - a, 0)), 0) AS BIGINT) AS n_removed
FROM versions LEFT JOIN sums USING (file_id) WHERE previous IS NOT NULL GROUP BY ALL"""
DOCUMENT_LENGTHS_BY_LANGUAGE = f"""WITH terms AS (
  SELECT lang, list_filter({_terms("coalesce(text, '')")}, lambda t: t <> '') AS t FROM documents
),
sizes AS (SELECT lang, len(t) AS tokens, len(list_filter(t, lambda x: regexp_matches(x, '{_WORD}'))) AS words FROM terms)
SELECT lang, count(*) AS n_docs, CAST(sum(tokens) AS BIGINT) AS n_tokens, CAST(sum(words) AS BIGINT) AS n_words,
       quantile_disc(tokens, 0.5) AS median_tokens, quantile_disc(tokens, 0.9) AS p90_tokens,
       quantile_disc(tokens, 0.99) AS p99_tokens, max(tokens) AS max_tokens,
       quantile_disc(words, 0.5) AS median_words, quantile_disc(words, 0.9) AS p90_words,
       quantile_disc(words, 0.99) AS p99_words, max(words) AS max_words
FROM sizes GROUP BY lang"""
KEY_PHRASES = f"""WITH lines AS (SELECT doc_id, unnest(string_split_regex(text, '[\\r\\n]+')) AS line FROM documents),
terms AS (SELECT doc_id, list_transform({_terms('line')}, lambda x: lower(x)) AS t FROM lines),
runs AS (
  SELECT doc_id, m, unnest(list_transform(range(1, len(t) - m + 2), lambda i: t[i:i + m - 1])) AS w
  FROM terms, (VALUES (2), (3), (4)) AS lengths(m)
),
words AS (SELECT * FROM runs WHERE len(list_filter(w, lambda x: regexp_matches(x, '{_WORD}'))) = m),
counted AS (SELECT m, w, count(*) AS n, count(DISTINCT doc_id) AS n_docs FROM words GROUP BY ALL),
cells AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY m, w[:-2]) AS DOUBLE) AS r, CAST(sum(n) OVER (PARTITION BY m, w[-1]) AS DOUBLE) AS c,
         CAST(sum(n) OVER (PARTITION BY m) AS DOUBLE) AS t FROM counted
),
rated AS (
  SELECT *, 2 * (n * ln(n / (r * c / t)) + if(r > n, (r - n) * ln((r - n) / (r * (t - c) / t)), 0)
    + if(c > n, (c - n) * ln((c - n) / ((t - r) * c / t)), 0)
    + if(t - r - c + n > 0, (t - r - c + n) * ln((t - r - c + n) / ((t - r) * (t - c) / t)), 0)) AS llr
  FROM cells WHERE n > r * c / t AND n_docs >= 5 AND r <= t AND c < t
)
SELECT array_to_string(w, ' ') AS phrase, m AS n_words, n, n_docs, round(llr, 6) AS llr FROM rated WHERE llr >= 10.83"""
SAVED_SEARCH_ALERTS = f"""WITH {REQUEST_CTES},
bags AS (SELECT request_id, list_sort(list(term)) AS terms FROM req_pieces GROUP BY 1),
saved AS (SELECT terms, min(sent_at) AS first_sent FROM bags JOIN reqs USING (request_id) GROUP BY 1),
words AS (SELECT file_id, list(DISTINCT lower(t)) AS held
          FROM (SELECT file_id, unnest({_terms('line')}) AS t FROM file_lines WHERE line IS NOT NULL) GROUP BY 1)
SELECT terms, CAST(arrived_at AS DATE) AS day, count(*) AS n_files, max_by(file_id, (arrived_at, file_id)) AS last_file
FROM saved JOIN source_files f ON f.arrived_at > first_sent JOIN words USING (file_id)
WHERE list_has_all(held, terms) AND NOT starts_with(base_name, '_') AND NOT starts_with(base_name, '.') GROUP BY ALL"""
