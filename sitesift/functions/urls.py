"""URL algebra as Column expressions: split, normalise, resolve, same-site tests and skip rules.

Everything here is plain regular expressions and higher-order array functions, so URL work stays
inside whole-stage code generation. Spark's ``parse_url`` is not used: it rejects URLs with spaces,
'|' or brackets, which captured pages do contain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Groups: 1 scheme, 2 '//' + authority, 3 path, 4 '?' + query, 5 '#' + fragment.
URL_PARTS = r"(?s)^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?$"

# Path split into the path proper and ';params' of its last segment.
PATH_PARAMS = r"(?s)^((?:.*/)?[^/;]*)(;[^/]*)?$"

# Authority of a URL (after '//' up to '/', '?' or '#').
AUTHORITY = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"

# A '.' or '..' segment somewhere in a path.
DOT_SEGMENT = r"(^|/)\.\.?(/|$)"

_SEP = "\x01"


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Column functions that use their input several times would otherwise copy the whole input
    expression into every use; nested URL functions then grow the plan exponentially.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _clean(url: Column) -> Column:
    return F.regexp_replace(url, "[\t\r\n\x01]", "")


def _parts(url: Column) -> Column:
    """array<string>(scheme, '//' + authority, path with params, '?' + query, '#' + fragment), one regex pass."""
    return F.split(F.regexp_replace(url, URL_PARTS, "$1\x01$2\x01$3\x01$4\x01$5"), _SEP, -1)


def split_url(url: Column) -> Column:
    """struct<scheme, netloc, path, params, query, fragment>; missing parts are ''.

    Tab, CR and LF are removed first; the scheme is lower-cased; the netloc keeps its case, port
    and user info; params are what follows the first ';' of the last path segment.
    """
    def build(p: Column) -> Column:
        full_path = p[2]
        return F.struct(
            F.lower(p[0]).alias("scheme"),
            F.substr(p[1], F.lit(3)).alias("netloc"),
            F.regexp_extract(full_path, PATH_PARAMS, 1).alias("path"),
            F.substr(F.regexp_extract(full_path, PATH_PARAMS, 2), F.lit(2)).alias("params"),
            F.substr(p[3], F.lit(2)).alias("query"),
            F.substr(p[4], F.lit(2)).alias("fragment"),
        )

    return let(_parts(_clean(url)), build)


def netloc(url: Column) -> Column:
    """Host part with port and user info, case kept; '' when there is none."""
    return F.regexp_extract(_clean(url), AUTHORITY, 1)


def url_path(url: Column) -> Column:
    """Path without params."""
    return F.regexp_extract(_parts(_clean(url))[2], PATH_PARAMS, 1)


def normalize_url(url: Column) -> Column:
    """The crawler's comparison form of a URL.

    scheme + '://' + netloc + path (+ ';' + params when non-empty) (+ '?' + query when non-empty):
    the fragment and an empty '?' disappear. Then, when the whole string ends in '/' and the path is
    longer than one character, every trailing '/' is removed (also when it ends a query value), so
    'http://h/' and 'http://h' stay different. Idempotent.
    """
    def build(p: Column) -> Column:
        path = F.regexp_extract(p[2], PATH_PARAMS, 1)
        params = F.regexp_extract(p[2], PATH_PARAMS, 2)
        query = p[3]
        rebuilt = F.concat(
            F.lower(p[0]), F.lit("://"), F.substr(p[1], F.lit(3)), path,
            F.when(params != ";", params).otherwise(F.lit("")),
            F.when(query != "?", query).otherwise(F.lit("")),
        )
        return let(rebuilt, lambda r: F.when(r.endswith("/") & (F.length(path) > 1),
                                             F.regexp_replace(r, "/+$", "")).otherwise(r))

    return let(_parts(_clean(url)), build)


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 section 5.2.4: resolve '.' and '..' segments; '..' above the root is dropped."""
    def build(p: Column) -> Column:
        absolute = p.startswith("/")
        segs = F.split(p, "/", -1)
        body = F.when(absolute, F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(1)))).otherwise(segs)
        stack = F.aggregate(
            body,
            F.array().cast("array<string>"),
            lambda acc, s: F.when(s == ".", acc)
            .when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
            .otherwise(F.concat(acc, F.array(s))),
        )
        last = F.element_at(segs, -1)
        stack = F.when(last.isin(".", ".."), F.concat(stack, F.array(F.lit("")))).otherwise(stack)
        joined = F.array_join(stack, "/")
        return F.when(p.rlike(DOT_SEGMENT),
                      F.when(absolute, F.concat(F.lit("/"), joined)).otherwise(joined)).otherwise(p)

    return let(path, build)


def resolve_url(base: Column, href: Column) -> Column:
    """RFC 3986 reference resolution of ``href`` against ``base``; the result is not normalised.

    An href with a scheme is kept unchanged (mailto:, tel:, javascript: included); '//host/p' takes
    the base scheme; '/p' replaces path and query; a relative path merges with the base path up to
    its last '/'; '?q' keeps the base path; '#f' keeps base path and query. Dot segments are removed. An empty
    host counts as none: '///p' equals '/p', and '//' gives the base without its fragment.
    """
    def build(s: Column) -> Column:
        b, r = s["b"], s["r"]
        b_scheme, b_auth, b_path, b_query = b[0], b[1], b[2], b[3]
        r_path, r_query, r_frag = r[2], r[3], r[4]
        r_auth = F.when(r[1] != "//", r[1]).otherwise("")
        merged = (
            F.when((b_auth != "") & (b_path == ""), F.concat(F.lit("/"), r_path))
            .otherwise(F.concat(F.regexp_extract(b_path, "^(.*/)?", 0), r_path))
        )
        to_clean = (
            F.when(r_auth != "", r_path)
            .when(r_path == "", F.lit(None).cast("string"))
            .when(r_path.startswith("/"), r_path)
            .otherwise(merged)
        )
        path = F.coalesce(remove_dot_segments(to_clean), b_path)
        query = F.when((r_auth == "") & (r_path == "") & (r_query == ""), b_query).otherwise(r_query)
        scheme = F.when(b_scheme != "", F.concat(b_scheme, F.lit(":"))).otherwise(F.lit(""))
        authority = F.when(r_auth != "", r_auth).otherwise(b_auth)
        return F.concat(scheme, authority, path, query, r_frag)

    both = F.struct(_parts(_clean(base)).alias("b"), _parts(F.regexp_replace(href, _SEP, "")).alias("r"))
    return F.when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), href).otherwise(let(both, build))


def rule_case(url_lower: Column, rules: Sequence[tuple[int, str]]) -> Column:
    """Priority of the first regex rule found in ``url_lower`` (rules sorted by priority), else null."""
    if not rules:
        return F.lit(None).cast("int")

    def build(u: Column) -> Column:
        expr = None
        for priority, pattern in sorted(rules):
            cond = u.rlike(pattern)
            expr = F.when(cond, F.lit(priority)) if expr is None else expr.when(cond, F.lit(priority))
        return expr.otherwise(F.lit(None).cast("int"))

    return let(url_lower, build)


def first_skip_rule(url: Column, rules: Sequence[tuple[int, str]]) -> Column:
    """Smallest priority of the skip rules matching the lower-cased URL, null when none matches."""
    return rule_case(F.lower(url), rules)


# Reference SQL (DuckDB) for the URL algebra. URL_PARTS_SQL is a query template over a relation
# with a ``url`` column ({source}); it adds scheme, netloc, path, params, query, fragment and the
# normalised url, with the same patterns as the Column functions above.
URL_PARTS_SQL = r"""
SELECT *, CASE WHEN rebuilt LIKE '%/' AND length(path) > 1 THEN rtrim(rebuilt, '/') ELSE rebuilt END AS normalized
FROM (
  SELECT *, scheme || '://' || netloc || path || CASE WHEN params <> '' THEN ';' || params ELSE '' END
            || CASE WHEN query <> '' THEN '?' || query ELSE '' END AS rebuilt
  FROM (
    SELECT s.*,
      lower(regexp_extract(c, '^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?$', 1)) AS scheme,
      substr(regexp_extract(c, '^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?$', 2), 3) AS netloc,
      regexp_extract(regexp_extract(c, '^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?$', 3),
                     '^((?:.*/)?[^/;]*)(;[^/]*)?$', 1) AS path,
      substr(regexp_extract(regexp_extract(c, '^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?$', 3),
                            '^((?:.*/)?[^/;]*)(;[^/]*)?$', 2), 2) AS params,
      substr(regexp_extract(c, '^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?$', 4), 2) AS query,
      substr(regexp_extract(c, '^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?$', 5), 2) AS fragment
    FROM (SELECT *, regexp_replace(url, '[\t\r\n]', '', 'g') AS c FROM ({source})) s
  )
)
"""

SPLIT_URL_SQL = "SELECT url, scheme, netloc, path, params, query, fragment FROM (" + URL_PARTS_SQL.format(
    source="SELECT DISTINCT url FROM web_captures") + ")"

NORMALIZE_URL_SQL = "SELECT url, normalized FROM (" + URL_PARTS_SQL.format(
    source="SELECT DISTINCT url FROM web_captures") + ")"
