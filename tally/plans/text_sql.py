"""DuckDB reference SQL for the text jobs, over tables registered as views.

Each constant states in SQL what the same-named job returns; the tests run both
and compare. Regular expressions are RE2. Separators: blank tokens split on
space, tab, LF, CR and FF; whitespace splits also take vertical tab (\\x0B).
"""

_BLANK = r"[^ \t\n\r\f]+"
_WS_RUN = r"[ \t\n\x0B\f\r]+"
_WS_TOKEN = r"[^ \t\n\x0B\f\r]+"

WORD_COUNT_SQL = rf"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(line, '{_BLANK}')) AS word FROM corpus_lines)
GROUP BY word
"""

WORD_COUNT_CLEAN_SQL = r"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(split_part(line, chr(9), 1), '[^ ",()*]+')) AS word
      FROM corpus_lines WHERE line IS NOT NULL)
WHERE regexp_full_match(word, '[A-Za-z0-9_]+')
GROUP BY word
"""

WORD_LIST_SQL = rf"""
SELECT DISTINCT word
FROM (SELECT unnest(regexp_extract_all(line, '{_WS_TOKEN}')) AS word FROM skip_words)
"""

WORD_COUNT_EXCLUDING_SQL = rf"""
WITH listed AS ({WORD_LIST_SQL}),
     w AS (SELECT unnest(regexp_extract_all(line, '{_BLANK}')) AS word FROM corpus_lines)
SELECT word, count(*)::BIGINT AS count FROM w
WHERE NOT EXISTS (SELECT 1 FROM listed WHERE listed.word = w.word)
GROUP BY word
"""

SKIP_WORD_HITS_SQL = rf"""
WITH listed AS ({WORD_LIST_SQL}),
     w AS (SELECT unnest(regexp_extract_all(line, '{_BLANK}')) AS word FROM corpus_lines)
SELECT word, count(*)::BIGINT AS count FROM w
WHERE EXISTS (SELECT 1 FROM listed WHERE listed.word = w.word)
GROUP BY word
"""

FIRST_FIELD_LINES_SQL = r"""
SELECT line_id, split_part(line, chr(9), 1) AS field FROM corpus_lines WHERE line IS NOT NULL
"""

WORD_COUNT_PER_FILE_SQL = rf"""
SELECT file_name, word, count(*)::BIGINT AS count
FROM (SELECT file_name, unnest(regexp_extract_all(line, '{_BLANK}')) AS word FROM corpus_lines)
GROUP BY file_name, word
"""

WORD_FILE_FREQUENCY_SQL = rf"""
WITH t AS (SELECT DISTINCT line_id, file_name, word
           FROM (SELECT line_id, file_name, unnest(regexp_extract_all(line, '{_BLANK}')) AS word
                 FROM corpus_lines))
SELECT word, count(DISTINCT file_name)::BIGINT AS files, count(*)::BIGINT AS lines
FROM t GROUP BY word
"""

TOP_WORDS_SQL = rf"""
SELECT (row_number() OVER (ORDER BY count DESC, word))::INTEGER AS rank, word, count
FROM ({WORD_COUNT_SQL}) ORDER BY rank LIMIT 100
"""


def _pair_sql(tokens: str) -> str:
    """Pair counts from per-line token counts; ``tokens`` is a list expression over ``line``."""
    return rf"""
WITH t AS (SELECT line_id, {tokens} AS toks FROM corpus_lines WHERE line IS NOT NULL),
     e AS (SELECT line_id, unnest(toks) AS tok FROM t WHERE len(toks) > 1),
     c AS (SELECT line_id, tok, count(*) AS n FROM e GROUP BY line_id, tok)
SELECT a.tok AS word, b.tok AS neighbor, sum(a.n * b.n)::BIGINT AS count
FROM c a JOIN c b ON a.line_id = b.line_id AND a.tok <> b.tok
GROUP BY a.tok, b.tok
"""


_SPLIT = rf"regexp_split_to_array(regexp_replace(line, '{_WS_RUN}$', ''), '{_WS_RUN}')"

COOCCURRENCE_PAIRS_SQL = _pair_sql(_SPLIT)

COOCCURRENCE_PAIRS_NO_EMPTY_SQL = _pair_sql(f"regexp_extract_all(line, '{_WS_TOKEN}')")

COOCCURRENCE_STRIPES_SQL = rf"""
WITH t AS (SELECT line_id, {_SPLIT} AS toks FROM corpus_lines WHERE line IS NOT NULL),
     words AS (SELECT DISTINCT unnest(toks) AS word FROM t WHERE len(toks) > 1),
     p AS ({COOCCURRENCE_PAIRS_SQL})
SELECT words.word,
       map_from_entries(coalesce(
           list({{'key': p.neighbor, 'value': p.count}} ORDER BY p.neighbor)
               FILTER (WHERE p.neighbor IS NOT NULL), [])) AS stripe
FROM words LEFT JOIN p ON words.word = p.word
GROUP BY words.word
"""

COOCCURRENCE_KEY_VALUE_LINES_SQL = rf"""
SELECT '(' || word || ', ' || neighbor || ')' || chr(9) || CAST(count AS VARCHAR) AS line
FROM ({COOCCURRENCE_PAIRS_SQL})
"""

TOP_COOCCURRING_PAIRS_SQL = rf"""
SELECT (row_number() OVER (ORDER BY count DESC, word, neighbor))::INTEGER AS rank,
       word, neighbor, count
FROM ({COOCCURRENCE_PAIRS_SQL}) ORDER BY rank LIMIT 100
"""


def _frequency_sql(tokens: str, marginal: str) -> str:
    return rf"""
WITH t AS (SELECT line_id, {tokens} AS toks FROM corpus_lines WHERE line IS NOT NULL),
     k AS (SELECT line_id, toks, len(toks) AS l FROM t WHERE len(toks) > 1),
     e AS (SELECT line_id, l, unnest(toks) AS tok FROM k),
     c AS (SELECT line_id, l, tok, count(*) AS n FROM e GROUP BY line_id, l, tok),
     m AS (SELECT tok, sum({marginal}) AS m FROM c GROUP BY tok),
     p AS (SELECT a.tok AS word, b.tok AS neighbor, sum(a.n * b.n) AS cnt
           FROM c a JOIN c b ON a.line_id = b.line_id AND a.tok <> b.tok
           GROUP BY a.tok, b.tok)
SELECT word, neighbor, (cnt / m.m)::DOUBLE AS freq FROM p JOIN m ON p.word = m.tok
"""


_CLEANED = (
    rf"regexp_split_to_array(regexp_replace(regexp_replace(line, '[^A-Za-z0-9_]+\]', ' ', 'g'),"
    rf" '{_WS_RUN}$', ''), '{_WS_RUN}')"
)

RELATIVE_FREQUENCY_SQL = _frequency_sql(_CLEANED, "n * l")
RELATIVE_FREQUENCY_NORMALIZED_SQL = _frequency_sql(_CLEANED, "n * (l - n)")
RELATIVE_FREQUENCY_WORDS_ONLY_SQL = _frequency_sql(
    "regexp_extract_all(line, '[A-Za-z0-9_]+')", "n * l"
)

FILE_KEY_TERMS_SQL = rf"""
WITH c AS ({WORD_COUNT_PER_FILE_SQL}),
     d AS (SELECT word, count(*)::BIGINT AS files FROM c GROUP BY word),
     s AS (SELECT file_name, word, count, files,
                  round(count * ln((SELECT count(DISTINCT file_name) FROM c) / files), 6) AS score
           FROM c JOIN d USING (word))
SELECT file_name, (row_number() OVER best)::INTEGER AS rank, word, count, files, score
FROM s WINDOW best AS (PARTITION BY file_name ORDER BY score DESC, word)
QUALIFY row_number() OVER best <= 10
"""
