"""DuckDB reference SQL for phrase search (view ``corpus_lines``)."""

# Compares every phrase with every stretch of the same number of words.
PHRASE_SEARCH_SQL = r"""
WITH w AS (
    SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS words
    FROM corpus_lines WHERE line IS NOT NULL
), phrases AS (
    SELECT DISTINCT words AS phrase FROM w WHERE len(words) BETWEEN 2 AND 4
), stretches AS (
    SELECT line_id, list_slice(words, i, i + n - 1) AS phrase
    FROM w, range(2, 5) AS lengths(n), LATERAL (SELECT unnest(range(1, len(words) - n + 2)) AS i)
)
SELECT array_to_string(phrase, ' ') AS phrase, line_id, count(*) AS occurrences
FROM stretches SEMI JOIN phrases USING (phrase) GROUP BY phrase, line_id
"""
