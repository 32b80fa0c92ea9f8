"""Fragments of the DuckDB reference SQL the tests compare the jobs with.

The fragments restate each rule independently of the Spark code: routing, cleaning, date
parsing, the marketplace lookup and a most-frequent-value subquery.
"""

from __future__ import annotations

TAG_RE = r"<[^>\n]*>"
EMOJI_RE = r"[\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]+"
SYMBOL_RE = r"[^\p{L}\p{N}\p{Z}\x08-\x0D\x1C-\x1F\x85_''.,;()]+"


def split_of(col: str = "source_file") -> str:
    stem = f"replace(split_part({col}, '.', 1), '-', '_')"
    return (
        f"CASE WHEN contains({stem}, 'train') THEN 'train' "
        f"WHEN contains({stem}, 'test') THEN 'test' "
        f"WHEN contains({stem}, 'validation') THEN 'validation' END"
    )


def html(c: str) -> str:
    return f"regexp_replace({c}, '{TAG_RE}', '', 'g')"


def emoji(c: str) -> str:
    return f"regexp_replace({c}, '{EMOJI_RE}', '', 'g')"


def symbols(c: str) -> str:
    return f"regexp_replace({c}, '{SYMBOL_RE}', '', 'g')"


KEEP_CLASS = r"\p{L}\p{N}\p{Z}\x08-\x0D\x1C-\x1F\x85_''.,;()"


def symbols_capped(c: str, runs: int) -> str:
    """Delete only the first ``runs`` runs: the prefix spanning them is cleaned, the rest kept."""
    head = f"regexp_extract({c}, '^(?:[{KEEP_CLASS}]*[^{KEEP_CLASS}]+){{0,{runs}}}')"
    return f"(regexp_replace({head}, '{SYMBOL_RE}', '', 'g') || substr({c}, length({head}) + 1))"


def clean(c: str) -> str:
    return symbols(emoji(html(c)))


def review_date(c: str = "review_date") -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '(?s)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ].*)?') "
        f"THEN try_strptime(substr({c}, 1, 10), '%Y-%m-%d')::DATE END"
    )


def weekday(c: str = "review_date") -> str:
    return f"CAST(dayofweek({review_date(c)}) AS INTEGER)"


def yes_no(c: str) -> str:
    return f"CAST(coalesce({c} = 'Y', false) AS INTEGER)"


ROUTED = f"(SELECT {split_of()} AS split, * EXCLUDE (source_file) FROM reviews WHERE {split_of()} IS NOT NULL)"

MARKETPLACE_LOOKUP = (
    "(SELECT CAST(u.e.value AS BIGINT) AS id, "
    "(list_filter(u.name, lambda x: x.key = u.e.key))[1].value AS marketplace "
    "FROM (SELECT unnest(id) AS e, name FROM marketplaces) u)"
)

CATEGORY_LOOKUP = "(SELECT CAST(id AS BIGINT) AS id, name AS product_category FROM categories)"


def mode_of(source: str, value: str, by: str) -> str:
    """One row per ``by`` with the most frequent non-NULL ``value`` (smallest on ties) as ``v``."""
    return (
        f"(SELECT {by}, v FROM (SELECT {by}, {value} AS v, row_number() OVER "
        f"(PARTITION BY {by} ORDER BY count(*) DESC, {value}) AS rn FROM {source} "
        f"WHERE {value} IS NOT NULL GROUP BY {by}, {value}) WHERE rn = 1)"
    )
