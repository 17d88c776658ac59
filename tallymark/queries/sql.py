"""Shared fragments of the DuckDB reference SQL that defines each query's expected result."""

DISTINCT_FEED = "(SELECT DISTINCT * FROM feed_lines)"

# Hex patterns for well-formed UTF-8 (Unicode, table 3-7): a continuation byte, and the first two
# bytes of a three-byte and of a four-byte sequence.
_UTF8_CONTINUATION = "[89AB]."
_UTF8_PREFIX_3 = f"(?:E0[AB].|ED[89].|E[1-9A-CEF]{_UTF8_CONTINUATION})"
_UTF8_PREFIX_4 = f"(?:F0[9AB].|F48.|F[1-3]{_UTF8_CONTINUATION})"
_UTF8_VALID = f"[0-7].|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION}|{_UTF8_PREFIX_3}{_UTF8_CONTINUATION}|{_UTF8_PREFIX_4}{_UTF8_CONTINUATION}{_UTF8_CONTINUATION}"
_UTF8_INVALID = f"{_UTF8_PREFIX_3}|{_UTF8_PREFIX_4}(?:{_UTF8_CONTINUATION})?|.."


def words(text: str) -> str:
    """Build an expression that tokenizes ``text`` into a list of words."""
    return rf"regexp_extract_all({text}, '[\p{{L}}\p{{M}}\p{{N}}]+')"


def lower_case(word: str) -> str:
    """Build an expression that lowercases ``word`` with full Unicode case mapping.

    DuckDB maps one character at a time, so final sigma and dotted capital I are special-cased.
    """
    final_sigma = r"([\p{Lu}\p{Ll}]\p{M}*)Σ(\p{M}*(?:$|[^\p{Lu}\p{Ll}\p{M}]))"
    dotted_i_replaced = f"replace({word}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_replaced}, '{final_sigma}', '\1ς\2', 'g'))"


def occurrences(table: str, text: str = "line", split: str | None = None) -> str:
    """Build a subquery that explodes ``table`` into one row per ``word`` and ``pos``.

    ``tokens`` holds all words of the input row.
    """
    return f"""(
    SELECT *, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos, unnest(tokens) AS word
    FROM (SELECT *, {split or words(text)} AS tokens FROM {table}))"""


def space_occurrences(table: str, text: str = "line") -> str:
    """Build an ``occurrences`` subquery that splits on single spaces."""
    return occurrences(table, split=f"string_split({text}, ' ')")


def word_counts(table: str, text: str = "line", by: str = "") -> str:
    """Build a subquery of ``(word, n)`` counts, preceded by any ``by`` grouping columns."""
    columns = f"{by}, word" if by else "word"
    return f"(SELECT {columns}, count(*) AS n FROM {occurrences(table, text)} GROUP BY ALL)"


def terms(list_name: str) -> str:
    """Build a subquery for the distinct non-null terms of a word list."""
    return f"""(
    SELECT DISTINCT term FROM word_lists WHERE list_name = '{list_name}' AND term NOTNULL)"""


def unit_draw(salt: str, key: str) -> str:
    """Build an expression that hashes ``key`` to a uniform draw in [0, 1) with the default seed."""
    digest = f"md5('42:{salt}:' || CAST({key} AS VARCHAR))"
    return f"(CAST('0x' || substr({digest}, 1, 8) AS BIGINT) / 4294967296e0)"


def points(table: str, key: str) -> str:
    """Build a subquery that draws a deterministic point ``(x, y)`` for each key."""
    x, y = unit_draw("x", key), unit_draw("y", key)
    return f"(SELECT {key}, {x} * 2 - 1 AS x, {y} * 2 - 1 AS y FROM {table})"


def circle_ratio(table: str) -> str:
    """Build a query for four times the fraction of a table's points in the unit circle."""
    return f"""
    SELECT count(inside) AS n, count(*) FILTER (inside) AS hits,
           4e0 * hits / nullif(n, 0) AS estimate
    FROM (SELECT x * x + y * y <= 1 AS inside FROM {table})"""


def decoded(table: str) -> str:
    """Build a subquery that decodes UTF-8 ``content`` into ``text`` and ``lines`` columns."""
    hex_without_bom = "regexp_replace(hex(content), '^EFBBBF', '')"
    byte_runs = f"regexp_extract_all({hex_without_bom}, '((?:{_UTF8_VALID})+)|{_UTF8_INVALID}', 1)"
    repaired = (
        f"list_transform({byte_runs}, lambda run: coalesce(nullif(run, ''), 'EFBFBD'))"
    )
    text = f"decode(unhex(coalesce(array_to_string({repaired}, ''), '')))"
    lines = r"regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n')"
    return f"""(
    SELECT *, CASE WHEN text = '' THEN [] ELSE {lines} END AS lines
    FROM (SELECT *, {text} AS text FROM {table}))"""


FEED_COUNTS = word_counts("feed_lines")
FEED_WITH_DRAWS = f"""(
    SELECT *, {unit_draw("sample", "line_id")} AS u, coalesce(sample_rate, 0.1e0) AS rate
    FROM {DISTINCT_FEED} LEFT JOIN text_sources USING (source_id))"""

FILE_TEXTS = decoded("text_files")
FILE_COUNTS = word_counts(FILE_TEXTS, "text")

RUN_SETTINGS = """(
    SELECT run_id, coalesce(half_width, 1) AS h, coalesce(radius, 1) AS r FROM trial_runs)"""
VALIDATED_POINTS = f"""(
    SELECT *, coalesce(x >= -h AND x < h AND y >= -h AND y < h, false) AS valid,
           valid AND x * x + y * y <= r * r AS hit
    FROM (SELECT DISTINCT * FROM trial_points) JOIN {RUN_SETTINGS} USING (run_id))"""
