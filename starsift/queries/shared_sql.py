"""Shared SQL fragments for the DuckDB reference queries.

These reimplement cleaning, tagging and text analysis in plain SQL, independently of the library,
so that the two implementations can be validated against each other.
"""


def parse_date_sql(date_col: str) -> str:
    """Build SQL that parses ``date_col`` as "month day, year", returning null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({date_col}, ' *\d\d? \d\d?, *\d{{4}} *')
        THEN try_strptime(regexp_replace(trim({date_col}, ' '), ', *', ' '), '%m %d %Y')::DATE END"""


def clean_reviews_sql(source: str) -> str:
    """Build SQL that cleans the reviews in ``source``, labels sentiment and drops null keys."""
    return f"""
    SELECT * REPLACE (
               replace(review_text, chr(0), '') AS review_text,
               replace(summary, chr(0), '') AS summary,
               replace(reviewer_name, chr(0), '') AS reviewer_name),
           {parse_date_sql("review_time")} AS review_date,
           year(review_date) || '-' || month(review_date) AS t,
           date_trunc('month', review_date)::DATE AS month_start,
           coalesce(overall > 3, false)::INT AS sentiment,
           row_number() OVER () AS row_id
    FROM {source} WHERE asin IS NOT NULL AND reviewer_id IS NOT NULL"""


def tags_sql(source: str, rules: str = "rules") -> str:
    """Build SQL that selects the distinct topic tags for the cleaned reviews in ``source``."""
    return f"""
    SELECT DISTINCT asin, reviewer_id, topic
    FROM {source} JOIN {rules} ON contains(review_text, keyword)"""


def tokenize_sql(source: str, columns: str, text_expr: str) -> str:
    """Build SQL that tokenizes ``text_expr`` and removes stop words.

    Each output row has ``columns`` from ``source``, a ``word`` and its position ``pos``.
    """
    return rf"""
    SELECT * FROM (
        SELECT {columns}, unnest(runs) AS word, generate_subscripts(runs, 1)::INT AS pos
        FROM (SELECT {columns},
                     regexp_extract_all(lower(replace({text_expr}, chr(0), '')), '[\pL\pN]+') AS runs
              FROM {source}))
    WHERE word NOT IN (SELECT word FROM stop_words)"""


# Porter2 stemmer. Each step rewrites the word w; r1 and r2 are the zero-based offsets of R1 and R2.
_SHORT_SYLLABLE_PATTERN = "'^[aeiouy][^aeiouy]$|[^aeiouy][aeiouy][^aeiouywxY]$'"
_STEMMER_SQL = rf"""
    WITH marked AS (
        SELECT word,
               regexp_replace(regexp_replace(word, '^y', 'Y'), '([aeiouy])y', '\1Y', 'g') AS w,
               length(regexp_extract(w, '^(gener|commun|arsen|.*?[aeiouy][^aeiouy]|.*)')) AS r1,
               r1 + length(regexp_extract(w[r1 + 1:], '^(.*?[aeiouy][^aeiouy]|.*)')) AS r2
        FROM (SELECT DISTINCT word FROM words)),
    plurals AS MATERIALIZED (
        SELECT word, r1, r2, CASE
            WHEN regexp_matches(w, 'sses$|..ie[ds]$') THEN w[:-3]
            WHEN regexp_matches(w, 'ie[ds]$|[aeiouy].*[^us]s$') THEN w[:-2]
            ELSE w END AS w
        FROM marked),
    participles AS MATERIALIZED (
        SELECT word, r1, r2, w AS singular, CASE
            WHEN suffix LIKE 'eed%' THEN if(length(base) >= r1, base || 'ee', w)
            WHEN suffix = '' OR NOT regexp_matches(base, '[aeiouy]') THEN w
            WHEN regexp_matches(base, '(at|bl|iz)$') THEN base || 'e'
            WHEN regexp_matches(base, '(bb|dd|ff|gg|mm|nn|pp|rr|tt)$') THEN base[:-2]
            WHEN length(base) = r1 AND regexp_matches(base, {_SHORT_SYLLABLE_PATTERN}) THEN base || 'e'
            ELSE base END AS w
        FROM (SELECT *, regexp_extract(w, '(eed|ed|ing)(ly)?$') AS suffix,
                     left(w, length(w) - length(suffix)) AS base FROM plurals)),
    final_y AS MATERIALIZED (
        SELECT * REPLACE (regexp_replace(w, '(.[^aeiouy])[yY]$', '\1i') AS w) FROM participles),
    step2 AS MATERIALIZED (
        SELECT word, r1, r2, singular, CASE
            WHEN suffix = '' OR length(base) < r1 THEN w
            WHEN suffix IN ('tional', 'entli', 'alli', 'ousli', 'fulli', 'lessli') THEN w[:-3]
            WHEN suffix IN ('enci', 'anci', 'abli', 'bli') THEN w[:-2] || 'e'
            WHEN suffix IN ('izer', 'ization') THEN base || 'ize'
            WHEN suffix IN ('ational', 'ation', 'ator') THEN base || 'ate'
            WHEN suffix IN ('alism', 'aliti') THEN base || 'al'
            WHEN suffix LIKE '%ness' THEN w[:-5]
            WHEN suffix = 'iviti' THEN base || 'ive'
            WHEN suffix = 'biliti' THEN base || 'ble'
            WHEN w LIKE '%logi' THEN w[:-2]
            WHEN regexp_matches(w, '[cdeghkmnrt]li$') THEN base
            ELSE w END AS w
        FROM (SELECT *, regexp_extract(w,
                  '(a?tional|[ea]nci|izer|(iz)?ation|ator|alism|(al|iv|bil)iti|(ful|ous|ive)ness'
                  || '|ogi|(ab|b|ent|al|ous|ful|less)?li)$') AS suffix,
                  left(w, length(w) - length(suffix)) AS base FROM final_y)),
    step3 AS MATERIALIZED (
        SELECT word, r1, r2, singular, CASE
            WHEN length(base) < if(suffix = 'ative', r2, r1) THEN w
            WHEN suffix = 'tional' THEN base || 'tion'
            WHEN suffix = 'ational' THEN base || 'ate'
            WHEN suffix IN ('alize', 'icate', 'iciti', 'ical') THEN base || suffix[:2]
            ELSE base END AS w
        FROM (SELECT *,
                  regexp_extract(w, '(a?tional|alize|icate|iciti|ical|ful|ness|ative)$') AS suffix,
                  left(w, length(w) - length(suffix)) AS base FROM step2)),
    step4 AS MATERIALIZED (
        SELECT word, r1, r2, singular,
               if(length(base) < r2 OR regexp_matches(w, '[^st]ion$'), w, base) AS w
        FROM (SELECT *, regexp_replace(w,
                  '(al|[ae]nce|er|ic|[ai]ble|ant|e?ment|ent|ism|ate|iti|ous|ive|ize|ion)$', ''
              ) AS base FROM step3))
    SELECT word, CASE
        WHEN length(word) <= 2 THEN word
        WHEN word IN ('sky', 'news', 'howe', 'atlas', 'cosmos', 'bias', 'andes') THEN word
        WHEN word IN ('skis', 'idly', 'gently', 'singly') THEN word[:-2]
        WHEN word IN ('ugly', 'early', 'only') THEN word[:-2] || 'i'
        WHEN word IN ('dying', 'lying', 'tying') THEN word[1] || 'ie'
        WHEN word = 'skies' THEN 'sky'
        WHEN regexp_full_match(singular, '(inn|out|cann|herr|earr)ing|(pro|ex|suc)ceed')
            THEN singular
        WHEN regexp_matches(w, '(e|ll)$') AND length(w) > r2 THEN lower(w[:-2])
        WHEN w LIKE '%e' AND length(w) > r1 AND NOT regexp_matches(w[:-2], {_SHORT_SYLLABLE_PATTERN})
            THEN lower(w[:-2])
        ELSE lower(w) END AS lexeme
    FROM step4"""


def lexemes_sql(source: str, columns: str, text_expr: str) -> str:
    """Build SQL that tokenizes and stems ``text_expr``.

    Each output row has ``columns`` from ``source``, a ``lexeme`` and its position ``pos``.
    """
    return f"""
    WITH words AS MATERIALIZED ({tokenize_sql(source, columns, text_expr)}), stems AS ({_STEMMER_SQL})
    SELECT {columns}, lexeme, pos FROM words JOIN stems USING (word)"""


def postings_sql(source: str, key_cols: str, text_expr: str) -> str:
    """Build SQL for an inverted index over ``text_expr`` in ``source``."""
    return f"""
    SELECT lexeme, {key_cols}, list_sort(list_distinct(list(pos))) AS positions
    FROM ({lexemes_sql(source, key_cols, text_expr)}) GROUP BY ALL"""


def match_all_terms_sql(documents: str, key_cols: str) -> str:
    """Build SQL that matches each search in ``terms`` to documents containing all its lexemes."""
    return f"""
    SELECT search_id, {key_cols}
    FROM {documents} JOIN terms USING (lexeme)
    JOIN (SELECT search_id, count(DISTINCT lexeme) AS needed FROM terms GROUP BY ALL)
        USING (search_id)
    GROUP BY search_id, {key_cols}, needed HAVING count(DISTINCT lexeme) = needed"""


SEARCH_TEXT = "summary || ' ' || review_text"
POSITIVE = "count(*) FILTER (sentiment = 1) AS positive"
NEGATIVE = "count(*) FILTER (sentiment = 0) AS negative"
ROUNDED_PRICE = "round(price::VARCHAR::DECIMAL(38, 18), 2)::DECIMAL(38, 2)"
PRICE_LABEL = f"coalesce(nullif({ROUNDED_PRICE}, 0)::VARCHAR, 'N/A')"
SAMPLE_ORDER = """
    if(sentiment = 1, -overall, overall) NULLS LAST, review_date DESC NULLS LAST, reviewer_id"""

REVIEWS = f"reviews AS MATERIALIZED ({clean_reviews_sql('raw_reviews')})"

MESSAGES = f"""
    messages AS MATERIALIZED ({clean_reviews_sql('(SELECT DISTINCT * FROM review_feed)')}),
    winners AS (
        SELECT * FROM messages QUALIFY 1 = row_number() OVER (
            PARTITION BY asin, reviewer_id ORDER BY received_at DESC, feed_id DESC))"""

RULES = "rules AS (SELECT topic, unnest(keywords) AS keyword FROM topic_rules)"

# CTEs for reviews, tags and mentions (one row per review and topic, joined on the review key).
MENTIONS = f"""{REVIEWS}, {RULES},
    tags AS ({tags_sql('reviews')}),
    mentions AS (SELECT * FROM reviews JOIN tags USING (asin, reviewer_id))"""

# CTEs for reviewed products and their rating aggregates. Must come after the reviews CTE.
PRODUCTS = """
    stats AS (
        SELECT asin, count(*) AS review_count, count(overall) AS rating_count,
               sum(overall) AS sum_overall, avg(overall) AS avg_overall
        FROM reviews GROUP BY asin),
    products AS MATERIALIZED (
        SELECT * REPLACE (
                   replace(brand, chr(0), '') AS brand,
                   replace(description, chr(0), '') AS description,
                   replace(img_url, chr(0), '') AS img_url,
                   replace(title, chr(0), '') AS title),
               row_number() OVER () AS row_id
        FROM raw_products JOIN stats USING (asin))"""

ROOT_CATEGORIES = "unnest(list_distinct([path[1] FOR path IN categories])) AS category"
CATEGORIES = f"categories AS (SELECT DISTINCT * FROM (SELECT asin, {ROOT_CATEGORIES} FROM raw_products))"

# CTEs for all edits with an ``is_valid`` flag, the keywords of valid edits, and the latest rules.
EDITS = """
    submitted AS (
        SELECT edit_id, saved_at, if(json_valid(rules_json), rules_json, 'null')::JSON AS document
        FROM rule_edits),
    entries AS (
        SELECT edit_id, e.key AS topic, e.value, e.type FROM submitted, json_each(document) AS e
        QUALIFY 1 = row_number() OVER (PARTITION BY edit_id, e.key ORDER BY e.id DESC)),
    edits AS (
        SELECT edit_id, saved_at, json_type(document) = 'OBJECT' AND edit_id NOT IN (
                   SELECT edit_id FROM entries WHERE type <> 'ARRAY'
                       OR len([k FOR k IN json_type(value, '$[*]') IF k <> 'VARCHAR']) > 0
               ) AS is_valid
        FROM submitted),
    edited_rules AS (
        SELECT edit_id, topic,
               unnest(if(json_array_length(value) = 0, [NULL], value ->> '$[*]')) AS keyword
        FROM entries JOIN edits USING (edit_id) WHERE is_valid),
    latest_edit AS (
        SELECT edit_id FROM edits WHERE is_valid ORDER BY saved_at DESC, edit_id DESC LIMIT 1),
    latest_rules AS (
        SELECT topic, keyword FROM edited_rules JOIN latest_edit USING (edit_id)
        UNION ALL
        SELECT topic, unnest(keywords) FROM topic_rules WHERE NOT EXISTS (FROM latest_edit))"""
