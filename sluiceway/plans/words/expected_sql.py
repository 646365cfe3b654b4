"""DuckDB SQL queries that define the expected results of the document reports."""

_LETTER_WORDS = r"(SELECT source, unnest(regexp_extract_all(text, '\p{L}+')) AS word FROM documents)"
_ASCII_WORDS = (
    "(SELECT unnest(regexp_extract_all(text, '[A-Za-z'']+')) AS word FROM documents)"
)

WORD_COUNTS = f"""
SELECT word, count(*) AS occurrences, word || ': ' || count(*) AS line FROM {_LETTER_WORDS} GROUP BY word
"""

MATCHING_WORD_COUNTS = f"""
SELECT word, count(*) AS occurrences FROM {_LETTER_WORDS}
WHERE regexp_full_match(word, '[Tt]h.*ing|and') GROUP BY word
"""

ASCII_WORD_COUNTS = (
    f"SELECT word, count(*) AS occurrences FROM {_ASCII_WORDS} GROUP BY word"
)

TOTALS_BY_WORD_LENGTH = f"""
SELECT if(length(word) <= 3, 'short_words', 'words') AS output_name, word, count(*) AS total
FROM {_ASCII_WORDS} GROUP BY word
UNION ALL
SELECT 'chars', '', coalesce(sum(length(replace(replace(text, chr(13), ''), chr(10), ''))), 0)::BIGINT FROM documents
"""

LINE_COUNTS = r"""
SELECT line, count(*) AS occurrences
FROM (
    SELECT unnest(string_split(regexp_replace(regexp_replace(text, '\r\n?', chr(10), 'g'), '\n$', ''), chr(10))) AS line
    FROM documents WHERE text <> '')
GROUP BY line
"""

TF_IDF = """
WITH counts AS (
    SELECT doc_id, lower(word) AS word, count(*) AS n
    FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS word FROM documents)
    GROUP BY ALL)
SELECT doc_id, word,
    n / sum(n) OVER (PARTITION BY doc_id)
    * ln((SELECT count(*) FROM documents WHERE text <> '') / count(*) OVER (PARTITION BY word)) AS tf_idf
FROM counts
"""

SOURCES_PER_LONG_WORD = f"""
SELECT word, string_agg(source, ',' ORDER BY source) AS all_sources
FROM (SELECT DISTINCT * FROM {_LETTER_WORDS} WHERE source <> '' AND length(word) >= 9) GROUP BY word
"""

TOP_WORDS_PER_PREFIX = f"""
SELECT prefix, (row_number() OVER (PARTITION BY prefix ORDER BY occurrences DESC, word DESC))::INT AS word_rank,
    word, occurrences
FROM (SELECT *, left(word, unnest(generate_series(1, length(word)))) AS prefix FROM ({ASCII_WORD_COUNTS}))
QUALIFY word_rank <= 5
"""

WORDS_PER_RANGE = r"""
SELECT doc_id, range_start, least(range_start + 1000, length(text)) AS range_end,
    len(regexp_extract_all(left(text, range_end), '\p{L}+'))
    - len(regexp_extract_all(left(text, range_start), '\p{L}+')) AS words
FROM (SELECT doc_id, text, unnest(range(0, length(text), 1000)) AS range_start FROM documents)
"""
