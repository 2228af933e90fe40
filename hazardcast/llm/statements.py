"""DuckDB SQL reference implementations of the exact corpus queries over ``documents``.

These queries enumerate every window and pair, so they are only suitable for small tables. Tests use
them to validate the operators, with which they share no hashing, bucketing or suffix array logic.
Document IDs must be unique.
"""

_WORDS_CTE = r"""
    split AS (
        SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS all_words FROM documents
    ),
    words AS (
        SELECT doc_id, len(all_words) AS n_words, unnest(all_words) AS word,
               generate_subscripts(all_words, 1) AS place
        FROM split
    )"""


def _passage_sql(num_words: int) -> str:
    """Build SQL for the n-gram starting at the current word, truncated at the document's end."""
    window_frame = f"ROWS BETWEEN CURRENT ROW AND {num_words - 1} FOLLOWING"
    return f"string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place {window_frame})"


SIMILARITY_CLUSTERS_SQL = f"""
    WITH RECURSIVE {_WORDS_CTE},
    members AS (
        SELECT doc_id, min(doc_id) OVER equal AS original, count(*) OVER equal AS copies
        FROM split WHERE len(all_words) > 0
        WINDOW equal AS (PARTITION BY lower(array_to_string(all_words, ' ')))
    ),
    grams AS (
        SELECT DISTINCT doc_id, copies, lower({_passage_sql(5)}) AS gram
        FROM words JOIN members USING (doc_id) WHERE doc_id = original
        QUALIFY place <= greatest(n_words - 4, 1)
    ),
    sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM grams),
    links AS MATERIALIZED (
        SELECT a.doc_id AS original, b.doc_id AS other, b.copies
        FROM sets a JOIN sets b ON a.gram = b.gram AND a.doc_id <> b.doc_id
        GROUP BY a.doc_id, b.doc_id, b.copies, a.size, b.size
        HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
    ),
    reached(original, root) AS (
        SELECT original, original FROM members
        UNION
        SELECT other, root FROM reached JOIN links USING (original)
    ),
    classes AS (SELECT original, min(root) AS root FROM reached GROUP BY original),
    linked AS (
        SELECT original, count(*) AS texts, sum(copies) AS others FROM links GROUP BY original
    )
    SELECT doc_id, coalesce(root, doc_id) AS class_id,
           (coalesce(copies - 1, 0) + coalesce(others, 0))::BIGINT AS n_links,
           coalesce(texts, 0) AS n_text_links, doc_id = class_id AS kept
    FROM documents LEFT JOIN members USING (doc_id)
    LEFT JOIN classes USING (original) LEFT JOIN linked USING (original)
"""

SUBSTRING_DEDUP_SQL = f"""
    WITH {_WORDS_CTE},
    windows AS (SELECT *, {_passage_sql(20)} AS passage FROM words),
    judged AS (
        SELECT *, place + 19 <= n_words
                  AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS later
        FROM windows
    ),
    covered AS (
        SELECT doc_id, place, word,
               bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
        FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), ''))
               AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

SUFFIX_DEDUP_SQL = """
    WITH split AS (
        SELECT doc_id, regexp_extract_all(hex(encode(text)), '.{2,100}') AS parts FROM documents
    ),
    parts AS (SELECT doc_id, unnest(parts) AS part, generate_subscripts(parts, 1) AS n FROM split),
    stretches AS (
        SELECT *, concat(part, lead(part) OVER (PARTITION BY doc_id ORDER BY n)) AS stretch
        FROM parts
    ),
    windows AS (
        SELECT doc_id, 50 * n + step AS place, substr(stretch, 2 * step + 1, 100) AS digits
        FROM (SELECT *, unnest(range(length(part) // 2)) AS step FROM stretches)
    ),
    shared AS (
        SELECT digits, min(doc_id) AS first_holder FROM windows WHERE length(digits) = 100
        GROUP BY digits HAVING count(*) > 1
    ),
    covered AS (
        SELECT doc_id, place, left(digits, 2) AS byte,
               bool_or((doc_id > first_holder) IS TRUE)
                   OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
        FROM windows LEFT JOIN shared USING (digits)
    ),
    runs AS (
        SELECT *, lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows
        FROM covered
    )
    SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (gone) AS n_removed,
           count(*) FILTER (gone AND NOT follows) AS n_spans,
           sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), '')))
               AS kept_sha256
    FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""

REPETITION_METRICS_SQL = rf"""
    WITH {_WORDS_CTE},
    windows AS (SELECT *, if(place + 7 <= n_words, {_passage_sql(8)}, NULL) AS passage FROM words),
    judged AS (
        SELECT *, count(passage) OVER (PARTITION BY doc_id, passage) > 1 AS twice FROM windows
    ),
    covered AS (
        SELECT doc_id, length(word) AS chars,
               bool_or(twice) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS inside
        FROM judged
    ),
    counts AS (
        SELECT doc_id, count(chars) AS n_words, coalesce(sum(chars), 0)::BIGINT AS word_chars,
               count(*) FILTER (inside) AS n_repeat_words,
               coalesce(sum(chars) FILTER (inside), 0)::BIGINT AS repeat_chars
        FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
    ),
    -- Consecutive windows that recur at the same distance form one repeat.
    recurrences AS (
        SELECT doc_id, b.place - a.place AS distance,
               a.place - row_number() OVER (PARTITION BY doc_id, distance ORDER BY a.place) AS run
        FROM windows a JOIN windows b USING (doc_id, passage) WHERE a.place < b.place
    ),
    repeats AS (
        SELECT doc_id, count(*) + 7 AS size FROM recurrences GROUP BY doc_id, distance, run
    ),
    longest AS (SELECT doc_id, max(size) AS size FROM repeats GROUP BY doc_id),
    texts AS (
        SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
               [line FOR line IN string_split(coalesce(text, ''), chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    )
    SELECT doc_id, n_words, word_chars, n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           NOT base_failed AND 100 * repeat_chars <= 30 * word_chars AND coalesce(size, 0) <= 200
               AS kept,
           repeat_chars, coalesce(size, 0) AS longest_repeat
    FROM counts JOIN texts USING (doc_id) LEFT JOIN longest USING (doc_id)
"""
