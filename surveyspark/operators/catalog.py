"""File catalog: links on fetched listing pages, held files, fetch attempts.

These operators restate the bookkeeping of a download run as table
operations over pages, listings and fetch logs that were already fetched.
"""

from __future__ import annotations

import html
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from surveyspark import presets

# Attributes of a tag: a name, and perhaps a value in double, single or no quotes. Possessive quantifiers keep the scan linear.
VALUE_PATTERN = r"""(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)?+"""
ATTRIBUTE_PATTERN = rf"[\s/]*+[^\s/>][^\s/>=]*+{VALUE_PATTERN}"
# Comments, scripts, styles and tags from left to right, so that none is sought inside another; group 2 holds an anchor's attributes.
MARKUP_PATTERN = (
    rf"(?is)<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>])(?:{ATTRIBUTE_PATTERN})*+[\s/]*+>.*?(?:</\1(?=[\s/>])|\z)"
    rf"|<a(?=[\s/>])((?:{ATTRIBUTE_PATTERN})*+)[\s/]*+>|<[a-z][^\s/>]*+(?:{ATTRIBUTE_PATTERN})*+[\s/]*+>"
)
# The first attribute named href, with its value in one of three groups.
HREF_PATTERN = (
    rf"(?is)^(?:(?![\s/]*+href(?:[\s/>=]|\z)){ATTRIBUTE_PATTERN})*+[\s/]*+href(?=[\s/>=]|\z)"
    r"""(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"'][^\s>]*+))?+)?+.*\z"""
)
ENTITY_PATTERN = r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);"
HELD_PATH_PATTERN = r"^data/raw/([^/]+)/([^/]+)$"


@F.pandas_udf(StringType())
def decode_entities(values: pd.Series) -> pd.Series:
    """Decode the named and numbered HTML character entities in attribute values, each once."""
    return values.str.replace(ENTITY_PATTERN, lambda m: html.unescape(m[0]), regex=True)


def extract_links(pages: DataFrame, keys: Sequence[str] = ("cycle", "page_order"), column: str = "html") -> DataFrame:
    """One row per anchor with an href, numbered from 1 in document order per page row.

    Anchors inside comments, scripts, styles and attribute values are none. An href without a value is empty.
    """
    anchors = F.regexp_extract_all(F.col(column), F.lit(MARKUP_PATTERN), F.lit(2))
    linked = F.filter(anchors, lambda attributes: attributes.rlike(HREF_PATTERN))
    return pages.select(*keys, F.posexplode(linked).alias("pos0", "attributes")).select(
        *keys,
        (F.col("pos0") + 1).cast("int").alias("pos"),
        decode_entities(F.regexp_replace("attributes", HREF_PATTERN, "$1$2$3")).alias("href"),
    )


def link_filename(href: Column) -> Column:
    return F.upper(F.substring_index(href, "/", -1))


def link_base(filename: Column) -> Column:
    return F.substring_index(F.substring_index(filename, "_", 1), ".", 1)


def select_links(links: DataFrame, host: str = presets.DEFAULT_HOST, needed: Sequence[str] = presets.NEEDED_FILES) -> DataFrame:
    """Links to needed data files, with upper-cased file name and absolute url."""
    href = F.col("href")
    fn = link_filename(href)
    kept = links.filter(F.lower(href).contains(".xpt")).withColumn("filename", fn)
    kept = kept.filter(link_base(F.col("filename")).isin(*needed))
    url = F.when(href.startswith("/"), F.concat(F.lit(host), href)).otherwise(href)
    return kept.select("cycle", "page_order", "pos", "filename", url.alias("url"))


def dedupe_links(selected: DataFrame) -> DataFrame:
    """One link per (cycle, filename): the first by page order, then position."""
    return selected.groupBy("cycle", "filename").agg(
        F.min_by("url", F.struct("page_order", "pos")).alias("url")
    )


def parse_held(held: DataFrame) -> DataFrame:
    """Held paths split into cycle and file name; other paths are ignored."""
    return held.select(
        "path",
        "length",
        F.regexp_extract("path", HELD_PATH_PATTERN, 1).alias("cycle"),
        F.regexp_extract("path", HELD_PATH_PATTERN, 2).alias("name"),
    ).filter(F.col("cycle") != "")


def plan_downloads(listed: DataFrame, held: DataFrame, min_bytes: int = presets.MIN_PAYLOAD_BYTES) -> DataFrame:
    """Listed files per cycle not yet held with a plausible size."""
    ok = held.filter(F.col("length") > min_bytes).select("path")
    want = listed.withColumn("path", F.concat(F.lit(presets.RAW_ROOT + "/"), "cycle", F.lit("/"), "filename"))
    return want.join(ok, "path", "left_anti").select("cycle", "filename", "url")


def reconcile_catalog(listed: DataFrame, held: DataFrame, min_bytes: int = presets.MIN_PAYLOAD_BYTES) -> DataFrame:
    """Listed vs held files: ok, stub, missing or unlisted, matched on upper-cased names."""
    h = parse_held(held).groupBy("cycle", F.upper("name").alias("filename")).agg(F.max("length").alias("length"))
    lst = listed.select("cycle", F.upper("filename").alias("filename"), F.lit(True).alias("_listed")).distinct()
    j = lst.join(h, ["cycle", "filename"], "full")
    status = (
        F.when(F.col("_listed").isNull(), F.lit("unlisted"))
        .when(F.col("length").isNull(), F.lit("missing"))
        .when(F.col("length") > min_bytes, F.lit("ok"))
        .otherwise(F.lit("stub"))
    )
    return j.select("cycle", "filename", status.alias("status"), "length")


def payload_accepted(status: Column, body_bytes: Column, min_bytes: int = presets.MIN_PAYLOAD_BYTES) -> Column:
    return F.coalesce((status == 200) & (body_bytes > min_bytes), F.lit(False))


def validate_payloads(log: DataFrame, min_bytes: int = presets.MIN_PAYLOAD_BYTES) -> DataFrame:
    """Every fetch attempt marked accepted or rejected (by status, then size)."""
    acc = payload_accepted(F.col("status"), F.col("body_bytes"), min_bytes)
    reason = F.when(acc, F.lit(None).cast("string")).when(F.col("status") != 200, F.lit("status")).otherwise(F.lit("too_small"))
    return log.select("url", "attempt", "fetched_at", "status", "body_bytes", acc.alias("accepted"), reason.alias("reason"))


def accept_fetches(log: DataFrame, min_bytes: int = presets.MIN_PAYLOAD_BYTES) -> DataFrame:
    """Per url: any accepted attempt, attempt count, first accepted time, status of the last attempt."""
    acc = payload_accepted(F.col("status"), F.col("body_bytes"), min_bytes)
    return log.groupBy("url").agg(
        F.bool_or(acc).alias("accepted"),
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.min(F.when(acc, F.col("fetched_at"))).alias("first_ok_at"),
        F.max_by("status", F.struct("attempt", "fetched_at")).alias("last_status"),
    )


def build_manifest(urls: DataFrame) -> DataFrame:
    """The file expected for each cycle and component, named by its address and not by a rule.

    Early laboratory files have names of their own, and components may share a file.
    """
    fn = link_filename(F.col("url"))
    path = F.concat(F.lit(presets.RAW_ROOT + "/"), F.col("cycle"), F.lit("/"), fn)
    return urls.select("cycle", "component", fn.alias("file_name"), path.alias("path"), "url")


def pending_files(manifest: DataFrame, held: DataFrame, min_bytes: int = presets.MIN_PAYLOAD_BYTES) -> DataFrame:
    """Manifest files not held with a plausible size: missing, or held only as a stub."""
    h = held.groupBy("path").agg(F.max("length").alias("length"))
    j = manifest.join(h, "path", "left")
    return j.filter(F.col("length").isNull() | (F.col("length") <= min_bytes)).select(
        "cycle", "component", "file_name", "path",
        F.when(F.col("length").isNull(), F.lit("missing")).otherwise(F.lit("stub")).alias("reason"),
    )


def discover_component_files(held: DataFrame, components: Sequence[str] = presets.COMPONENTS) -> DataFrame:
    """Per cycle and component the one held file the harmonization reads.

    DEMO matches names starting with DEMO (preferred) or P_DEMO; another
    component matches names containing it (case-sensitive). Only .xpt and
    .XPT names count, .xpt preferred; then the smallest path. Cycles without
    a DEMO file give no rows.
    """
    files = parse_held(held)
    files = files.filter(F.col("name").endswith(".xpt") | F.col("name").endswith(".XPT"))
    cand = files.select("cycle", "path", "length", "name", F.explode(F.array(*[F.lit(c) for c in components])).alias("component"))
    name = F.col("name")
    comp = F.col("component")
    pref = (
        F.when(comp == "DEMO", F.when(name.startswith("DEMO"), F.lit(0)).when(name.startswith("P_DEMO"), F.lit(1)))
        .otherwise(F.when(F.instr(name, comp) > 0, F.lit(0)))
    )
    ext_pref = F.when(name.endswith(".xpt"), F.lit(0)).otherwise(F.lit(1))
    matched = cand.withColumn("_pref", pref).filter(F.col("_pref").isNotNull())
    chosen = matched.groupBy("cycle", "component").agg(
        F.min_by(F.struct("path", "length"), F.struct("_pref", ext_pref.alias("_ext"), "path")).alias("f")
    )
    has_demo = F.max((F.col("component") == "DEMO").cast("int")).over(Window.partitionBy("cycle"))
    return chosen.withColumn("_demo", has_demo).filter(F.col("_demo") == 1).select("cycle", "component", "f.path", "f.length")


# ---- Reference SQL (DuckDB) ---------------------------------------------------------

VALIDATE_PAYLOADS_SQL = f"""
SELECT url, attempt, fetched_at, status, body_bytes,
  coalesce(status = 200 AND body_bytes > {presets.MIN_PAYLOAD_BYTES}, false) AS accepted,
  CASE WHEN coalesce(status = 200 AND body_bytes > {presets.MIN_PAYLOAD_BYTES}, false) THEN NULL
       WHEN status <> 200 THEN 'status' ELSE 'too_small' END AS reason
FROM fetch_log"""

ACCEPT_FETCHES_SQL = f"""
SELECT url, bool_or(status = 200 AND body_bytes > {presets.MIN_PAYLOAD_BYTES}) AS accepted,
  CAST(count(*) AS BIGINT) AS attempts,
  min(fetched_at) FILTER (WHERE status = 200 AND body_bytes > {presets.MIN_PAYLOAD_BYTES}) AS first_ok_at,
  arg_max(status, (attempt, fetched_at)) AS last_status
FROM fetch_log GROUP BY url"""


_ENTITIES = [("&quot;", '"'), ("&#34;", '"'), ("&#39;", "'"), ("&#x27;", "'"), ("&apos;", "'"),
             ("&lt;", "<"), ("&gt;", ">"), ("&#47;", "/"), ("&#x2F;", "/"), ("&amp;", "&")]


def _sql_text(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def _decode_sql(expr: str) -> str:
    for e, ch in _ENTITIES:
        expr = f"replace({expr}, {_sql_text(e)}, {_sql_text(ch)})"
    return expr


# Plain patterns, enough for pages whose comments, scripts and attribute values hold none of the others.
COMMENT_PATTERN = r"(?s)<!--.*?-->"
SCRIPT_PATTERN = r"(?is)<script\b[^>]*>.*?</script\s*>"
ANCHOR_HREF_PATTERN = r"""(?is)<a(?:\s[^>]*?)?\shref\s*=\s*(?:"([^"]*)"|'([^']*)')"""

_NEEDED_SQL = ", ".join(_sql_text(n) for n in presets.NEEDED_FILES)

EXTRACT_LINKS_SQL = f"""
WITH b AS (
  SELECT cycle, page_order,
    regexp_replace(regexp_replace(html, {_sql_text(COMMENT_PATTERN)}, '', 'g'), {_sql_text(SCRIPT_PATTERN)}, '', 'g') AS body
  FROM listing_pages
), m AS (
  SELECT cycle, page_order,
    regexp_extract_all(body, {_sql_text(ANCHOR_HREF_PATTERN)}, 1) AS dq,
    regexp_extract_all(body, {_sql_text(ANCHOR_HREF_PATTERN)}, 2) AS sq
  FROM b
), e AS (
  SELECT cycle, page_order, unnest(generate_series(1, len(dq))) AS pos, dq, sq FROM m
)
SELECT cycle, page_order, CAST(pos AS INTEGER) AS pos,
  {_decode_sql("CASE WHEN dq[pos] <> '' THEN dq[pos] ELSE sq[pos] END")} AS href
FROM e"""


def select_links_sql(host: str = presets.DEFAULT_HOST) -> str:
    return f"""
WITH l AS ({EXTRACT_LINKS_SQL}),
f AS (SELECT *, upper(regexp_extract(href, '([^/]*)$', 1)) AS filename FROM l WHERE contains(lower(href), '.xpt'))
SELECT cycle, page_order, pos, filename,
  CASE WHEN starts_with(href, '/') THEN {_sql_text(host)} || href ELSE href END AS url
FROM f WHERE split_part(split_part(filename, '_', 1), '.', 1) IN ({_NEEDED_SQL})"""


def dedupe_links_sql(host: str = presets.DEFAULT_HOST) -> str:
    return f"""
WITH s AS ({select_links_sql(host)})
SELECT cycle, filename, arg_min(url, page_order * 1000000 + pos) AS url FROM s GROUP BY cycle, filename"""


SELECT_LINKS_SQL = select_links_sql()
DEDUPE_LINKS_SQL = dedupe_links_sql()

PLAN_DOWNLOADS_SQL = f"""
WITH d AS ({DEDUPE_LINKS_SQL})
SELECT cycle, filename, url FROM d
WHERE NOT EXISTS (
  SELECT 1 FROM held_files h
  WHERE h.path = 'data/raw/' || d.cycle || '/' || d.filename AND h.length > {presets.MIN_PAYLOAD_BYTES})"""

RECONCILE_CATALOG_SQL = f"""
WITH d AS (SELECT DISTINCT cycle, upper(filename) AS filename FROM ({DEDUPE_LINKS_SQL}) t),
h AS (
  SELECT regexp_extract(path, '^data/raw/([^/]+)/([^/]+)$', 1) AS cycle,
    upper(regexp_extract(path, '^data/raw/([^/]+)/([^/]+)$', 2)) AS filename, max(length) AS length
  FROM held_files WHERE regexp_matches(path, '^data/raw/([^/]+)/([^/]+)$') GROUP BY ALL
)
SELECT coalesce(d.cycle, h.cycle) AS cycle, coalesce(d.filename, h.filename) AS filename,
  CASE WHEN d.filename IS NULL THEN 'unlisted' WHEN h.length IS NULL THEN 'missing'
       WHEN h.length > {presets.MIN_PAYLOAD_BYTES} THEN 'ok' ELSE 'stub' END AS status,
  h.length
FROM d FULL JOIN h ON d.cycle = h.cycle AND d.filename = h.filename"""

DISCOVER_COMPONENT_FILES_SQL = f"""
WITH f AS (
  SELECT path, length, regexp_extract(path, '^data/raw/([^/]+)/([^/]+)$', 1) AS cycle,
    regexp_extract(path, '^data/raw/([^/]+)/([^/]+)$', 2) AS name
  FROM held_files WHERE regexp_matches(path, '^data/raw/([^/]+)/([^/]+)$')
    AND (ends_with(path, '.xpt') OR ends_with(path, '.XPT'))
), c AS (SELECT unnest([{", ".join(_sql_text(c) for c in presets.COMPONENTS)}]) AS component),
m AS (
  SELECT f.*, c.component,
    CASE WHEN c.component = 'DEMO' THEN (CASE WHEN starts_with(name, 'DEMO') THEN 0 WHEN starts_with(name, 'P_DEMO') THEN 1 END)
         WHEN contains(name, c.component) THEN 0 END AS pref,
    CASE WHEN ends_with(name, '.xpt') THEN 0 ELSE 1 END AS ext
  FROM f, c
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cycle, component ORDER BY pref, ext, path) AS rn FROM m WHERE pref IS NOT NULL
)
SELECT cycle, component, path, length FROM ranked r
WHERE rn = 1 AND EXISTS (SELECT 1 FROM ranked x WHERE x.cycle = r.cycle AND x.component = 'DEMO')"""


BUILD_MANIFEST_SQL = """
SELECT cycle, component, upper(regexp_extract(url, '([^/]*)$', 1)) AS file_name,
  'data/raw/' || cycle || '/' || upper(regexp_extract(url, '([^/]*)$', 1)) AS path, url
FROM file_urls"""

PENDING_FILES_SQL = f"""
WITH m AS ({BUILD_MANIFEST_SQL}),
h AS (SELECT path, max(length) AS length FROM held_files GROUP BY path)
SELECT m.cycle, m.component, m.file_name, m.path,
  CASE WHEN h.length IS NULL THEN 'missing' ELSE 'stub' END AS reason
FROM m LEFT JOIN h ON m.path = h.path
WHERE h.length IS NULL OR h.length <= {presets.MIN_PAYLOAD_BYTES}"""
