"""DuckDB reference queries for the corpus queries whose results can be expressed in SQL.

They enumerate every window or line by brute force and share no logic with the operators.
"""

_WHITESPACE_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def _word_positions_sql(table: str, key: str, words_expr: str) -> str:
    return f"""(
    SELECT {key}, len(list) AS total, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT {key}, {words_expr} AS list FROM {table}))"""


def _word_windows_sql(words_table: str, key: str, size: int | str) -> str:
    return f"""(
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {size} - 1 FOLLOWING) AS run
    FROM {words_table} QUALIFY place + {size} - 1 <= total)"""


SUBSTRING_DEDUP_SQL = f"""
    WITH words AS {_word_positions_sql("documents", "doc_id", _WHITESPACE_WORDS_SQL)},
    removed AS (
        SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place, true AS is_removed
        FROM (
            FROM {_word_windows_sql("words", "doc_id", 13)}
            QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)))
    SELECT doc_id, count(word) AS n_words, count(is_removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (is_removed IS NULL), ''))
            AS kept_sha256
    FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
    GROUP BY doc_id"""

BENCHMARK_CONTAMINATION_SQL = f"""
    WITH words AS {_word_positions_sql("documents", "doc_id", _ALPHANUMERIC_WORDS_SQL)},
    items AS (SELECT *, row_number() OVER () AS item_no FROM benchmark),
    item_words AS (
        SELECT *, least(total, 10) AS size
        FROM {_word_positions_sql("items", "item_no, item_id", _ALPHANUMERIC_WORDS_SQL)}),
    sized AS (FROM words, (SELECT DISTINCT size FROM item_words)),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(d.place, d.place + d.size)) AS place
        FROM {_word_windows_sql("sized", "doc_id, size", "size")} AS d
        JOIN {_word_windows_sql("item_words", "item_no", "size")} USING (run))
    SELECT doc_id, any_value(len({_ALPHANUMERIC_WORDS_SQL})) AS n_words, count(DISTINCT place) AS n_hit,
        count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        n_hit > 0 AS contaminated
    FROM documents LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""

QUALITY_RULES_SQL = rf"""
    WITH words AS {_word_positions_sql("documents", "doc_id", _WHITESPACE_WORDS_SQL)},
    repeats AS (
        SELECT doc_id, count(DISTINCT place) AS repeated FROM (
            SELECT doc_id, unnest(range(place, place + 3)) AS place FROM (
                FROM {_word_windows_sql("words", "doc_id", 3)}
                QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1))
        GROUP BY doc_id),
    lines AS (
        SELECT *, lower(regexp_replace(line, '[^\pL\pM]+', '', 'g')) AS letters FROM (
            SELECT doc_id, source, md5(text) AS content, unnest(split(text, chr(10))) AS line,
                count(DISTINCT coalesce(md5(text), '')) OVER (PARTITION BY source) AS hosted
            FROM documents)),
    losses AS (
        SELECT doc_id, count(*) FILTER (is_frequent) AS removed, sum(len(letters)) AS total,
            coalesce(sum(len(letters)) FILTER (NOT is_frequent), 0) AS remaining
        FROM (
            SELECT *, letters <> '' AND count(DISTINCT content) OVER (PARTITION BY source, letters)
                > greatest(10, 0.001 * hosted) AS is_frequent
            FROM lines)
        GROUP BY doc_id)
    SELECT doc_id, len(list) AS n_words, len(array_to_string(list, '')) AS word_chars,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        len(worded) - len(list_distinct(worded)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        NOT base_failed AND (removed = 0 OR remaining >= greatest(50, 0.3 * total)) AS kept,
        coalesce(removed, 0) AS n_removed_lines
    FROM (
        SELECT *, {_WHITESPACE_WORDS_SQL} AS list, [line FOR line IN split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS worded
        FROM documents)
    LEFT JOIN repeats USING (doc_id) LEFT JOIN losses USING (doc_id)"""
