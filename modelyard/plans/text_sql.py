"""DuckDB statements over the raw ``news_records`` and ``word_vector_lines`` views that state
what the text jobs return.

DuckDB's regular expressions have no look-behind, so sentence boundaries are
marked with a control character (code 31) first and split on it.
"""

# Unicode white space as a regular-expression character class.
_WS = r"[\s\x{0b}\x{85}\p{Z}]"

# A word: a run of characters other than space, tab, newline and ASCII punctuation
# except the apostrophe.
_WORD = r"""[^!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~\t\n ]+"""

CORPUS_SQL = """
SELECT record_id AS doc_id,
       headline || '. ' || short_description AS text,
       CASE WHEN category = 'THE WORLDPOST' THEN 'WORLDPOST' ELSE category END AS label
FROM news_records
"""

CATEGORY_REMAP_SQL = """
SELECT record_id, CASE WHEN category = 'THE WORLDPOST' THEN 'WORLDPOST' ELSE category END AS label
FROM news_records
"""

CORPUS_VALIDATION_SQL = f"""
WITH c AS ({CORPUS_SQL})
SELECT 'class_count' AS "check", 30::BIGINT AS expected, count(DISTINCT label)::BIGINT AS actual,
       count(DISTINCT label) = 30 AS ok FROM c
UNION ALL
SELECT 'null_text', 0, count(*) FILTER (WHERE text IS NULL), count(*) FILTER (WHERE text IS NULL) = 0 FROM c
UNION ALL
SELECT 'null_label', 0, count(*) FILTER (WHERE label IS NULL), count(*) FILTER (WHERE label IS NULL) = 0 FROM c
"""

CLASS_INDEX_SQL = f"""
WITH c AS ({CORPUS_SQL}),
l AS (SELECT DISTINCT label FROM c WHERE label IS NOT NULL),
i AS (SELECT label, CAST(row_number() OVER (ORDER BY label COLLATE "binary") - 1 AS INTEGER) AS idx FROM l),
k AS (SELECT count(*) AS k FROM l)
SELECT label, idx, list_transform(range(k), lambda j: CASE WHEN j = idx THEN 1 ELSE 0 END)::INTEGER[] AS one_hot
FROM i, k
"""

TEXT_CLEAN_SQL = f"""
WITH c AS ({CORPUS_SQL})
SELECT doc_id,
       lower(regexp_replace(regexp_replace(translate(text, '\\''"', ''), '^{_WS}+', ''), '{_WS}+$', '')) AS clean
FROM c
"""

SENTENCE_SPLIT_SQL = f"""
WITH t AS ({TEXT_CLEAN_SQL}),
p AS (
  SELECT doc_id, string_split(regexp_replace(clean, '([.!?]){_WS}+', '\\1' || chr(31), 'g'), chr(31)) AS pieces
  FROM t WHERE clean IS NOT NULL
),
u AS (SELECT doc_id, unnest(pieces) AS sentence, unnest(range(len(pieces))) AS sent_pos FROM p)
SELECT doc_id, CAST(sent_pos AS INTEGER) AS sent_pos, sentence FROM u WHERE sentence <> ''
"""

WORD_TOKENIZE_SQL = f"""
WITH s AS ({SENTENCE_SPLIT_SQL}),
w AS (SELECT doc_id, sent_pos, regexp_extract_all(sentence, '{_WORD}') AS words FROM s),
u AS (SELECT doc_id, sent_pos, unnest(words) AS word, unnest(range(len(words))) AS tok_pos FROM w)
SELECT doc_id, sent_pos, CAST(tok_pos AS INTEGER) AS tok_pos, word FROM u
"""

WORD_FREQUENCIES_SQL = f"""
WITH t AS ({WORD_TOKENIZE_SQL}),
r AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS freq,
         row_number() OVER (PARTITION BY word ORDER BY doc_id, sent_pos, tok_pos) AS rn
  FROM t
)
SELECT word, freq, doc_id AS first_doc, sent_pos AS first_sent, tok_pos AS first_tok FROM r WHERE rn = 1
"""

VOCABULARY_BUILD_SQL = f"""
WITH f AS ({WORD_FREQUENCIES_SQL}),
r AS (
  SELECT word, freq,
         CAST(row_number() OVER (ORDER BY freq DESC, first_doc, first_sent, first_tok) + 1 AS INTEGER) AS token_id
  FROM f
)
SELECT word, token_id, freq FROM r WHERE token_id < 200000
"""

DOCUMENT_ENCODE_SQL = f"""
WITH c AS ({CORPUS_SQL}),
t AS ({WORD_TOKENIZE_SQL}),
v AS ({VOCABULARY_BUILD_SQL}),
k AS (
  SELECT t.doc_id, t.sent_pos, t.tok_pos, v.token_id,
         row_number() OVER (PARTITION BY t.doc_id, t.sent_pos ORDER BY t.tok_pos) - 1 AS slot
  FROM t JOIN v USING (word) WHERE t.sent_pos < 4
),
rows AS (
  SELECT doc_id, sent_pos, list(token_id ORDER BY slot) AS ids, count(*) AS n
  FROM k WHERE slot < 150 GROUP BY doc_id, sent_pos
),
docs AS (SELECT doc_id FROM c WHERE text IS NOT NULL AND label IS NOT NULL),
grid AS (
  SELECT d.doc_id, s.s,
         CASE WHEN r.ids IS NULL THEN list_transform(range(150), lambda z: 0)
              ELSE list_concat(r.ids, list_transform(range(150 - len(r.ids)), lambda z: 0)) END AS row,
         coalesce(r.n, 0) AS n
  FROM docs d CROSS JOIN range(4) s(s)
  LEFT JOIN rows r ON r.doc_id = d.doc_id AND r.sent_pos = s.s
)
SELECT doc_id, CAST(list(row ORDER BY s) AS INTEGER[][]) AS ids, CAST(sum(n) AS INTEGER) AS n_kept
FROM grid GROUP BY doc_id
"""

LENGTH_QUANTILES_SQL = f"""
WITH s AS ({SENTENCE_SPLIT_SQL}),
t AS ({TEXT_CLEAN_SQL}),
per_sentence AS (SELECT len(regexp_extract_all(sentence, '{_WORD}')) AS v FROM s),
per_doc AS (
  SELECT count(s.sent_pos) AS v FROM t LEFT JOIN s USING (doc_id) WHERE t.clean IS NOT NULL GROUP BY t.doc_id
),
obs AS (
  SELECT 'words_per_sentence' AS measure, v FROM per_sentence
  UNION ALL SELECT 'sentences_per_document', v FROM per_doc
),
ranked AS (
  SELECT measure, v, row_number() OVER (PARTITION BY measure ORDER BY v) AS r, count(*) OVER (PARTITION BY measure) AS n
  FROM obs
)
SELECT measure, CAST(min(v) AS BIGINT) AS value, CAST(max(n) AS BIGINT) AS n
FROM ranked WHERE r >= ceil(0.95 * n) GROUP BY measure
"""

WORD_VECTORS_SQL = f"""
WITH l AS (
  SELECT line_no, regexp_replace(regexp_replace(line, '^{_WS}+', ''), '{_WS}+$', '') AS t FROM word_vector_lines
),
p AS (SELECT line_no, regexp_split_to_array(t, '{_WS}+') AS parts FROM l WHERE t <> ''),
good AS (
  SELECT line_no, parts[1] AS word, parts[2:] AS vals FROM p
  WHERE len(parts) = 101
    AND len(list_filter(parts[2:], lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0
),
r AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY line_no DESC) AS rn FROM good)
SELECT word, CAST(vals AS FLOAT[]) AS vector, line_no FROM r WHERE rn = 1
"""

EMBEDDING_COVERAGE_SQL = f"""
WITH c AS ({CORPUS_SQL}),
t AS ({WORD_TOKENIZE_SQL}),
words AS (
  SELECT DISTINCT t.word FROM t JOIN c USING (doc_id) WHERE c.text IS NOT NULL AND c.label IS NOT NULL
),
v AS ({WORD_VECTORS_SQL})
SELECT count(*) AS total_words,
       count(*) FILTER (WHERE v.word IS NULL) AS absent_words,
       100.0 * count(*) FILTER (WHERE v.word IS NULL) / nullif(count(*), 0) AS absent_pct
FROM words LEFT JOIN v USING (word)
"""

# Lines the vector loader refuses, with the first reason that applies.
WORD_VECTOR_BAD_LINES_SQL = f"""
WITH l AS (
  SELECT line_no, line, regexp_replace(regexp_replace(line, '^{_WS}+', ''), '{_WS}+$', '') AS t FROM word_vector_lines
),
p AS (SELECT line_no, line, regexp_split_to_array(t, '{_WS}+') AS parts FROM l WHERE t <> '')
SELECT line_no, line,
       CASE WHEN len(parts) - 1 <> 100 THEN 'width' ELSE 'not_numeric' END AS reason
FROM p
WHERE len(parts) - 1 <> 100
   OR len(list_filter(parts[2:], lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))) > 0
"""
