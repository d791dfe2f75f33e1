"""Block or allow pages by host and path rules, and propagate the verdicts to each page's aliases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    flatten,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from loanloom.llm.components import connected_components
from loanloom.llm.documents import left_join_results
from loanloom.llm.expressions import lower_ascii
from loanloom.sources.storage import materialize, workspace

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(utm_\w+|gclid|fbclid)=[^&]*&?"

# Browsers ignore tags inside comments and scripts.
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_TAG_PATTERN = r"""(?i)<link\b[^<>]*\srel\s*=\s*["']?canonical\b[^<>]*"""
_CANONICAL_TARGET_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^\s"']+)"""
_REFRESH_TAG_PATTERN = r"""(?i)<meta\b[^<>]*\shttp-equiv\s*=\s*["']?refresh\b[^<>]*"""
_REFRESH_TARGET_PATTERN = r"""(?i)[;,]\s*url\s*=\s*["']?([^\s"']+)"""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``alias_rule`` to pages with a ``url`` and ``html``.

    ``rules`` has ``host``, ``path`` and a ``verdict`` of allow or block. A rule matches its host and all subdomains
    if its path is a prefix of the URL's path. The longest matching rule sets the verdict, and allow wins ties.

    URLs are aliases if a chain of canonical links, meta refresh tags or ``redirects`` (``url``, ``target``) connects
    them in either direction, whether or not they were crawled. So are URLs that differ only in scheme, userinfo,
    default port, ``www.``, tracking parameters, fragment or trailing slash. A page with no matching rule is blocked if
    an alias is blocked and none is explicitly allowed. ``alias_rule`` names the inherited rule. The default is allow.

    A URL that is null or has no ``://`` has an empty host and path, no rule and no alias. Null HTML has no links.
    Rules without a host or a valid verdict are ignored, and rules without a path match every path. Duplicate rows are
    preserved. Existing columns with the names above are replaced, and all others pass through.
    """
    url = col("url")
    links = pages.select(
        "url", explode_outer(_extract_alias_targets(col("html"))).alias("target")
    )
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    with workspace(pages.sparkSession) as stage:
        links = stage(
            links.filter(_extract_host(url) != "").select(
                "url", _resolve_url(col("target"), url).alias("target")
            )
        )
        urls = links.select(explode(array("url", "target")).alias("url")).filter(
            _extract_host(url) != ""
        )
        url_rules = stage(
            _with_best_rule(urls, rules).withColumn("node", _normalize_url(url))
        )
        edges = links.filter(_extract_host(col("target")) != "").select(
            _normalize_url(url), _normalize_url(col("target"))
        )
        url_components = url_rules.join(
            connected_components(edges, stage), "node", "left"
        )
        url_components = stage(
            url_components.select(
                "url", "own", coalesce("component", "node").alias("component")
            )
        )
        component_rules = stage(
            url_components.filter(col("own").isNotNull())
            .groupBy("component")
            .agg(F.min("own").alias("shared"))
        )
        verdicts = materialize(
            url_components.join(component_rules, "component").select(
                "url",
                col("own.rule"),
                coalesce("own.verdict", "shared.verdict").alias("verdict"),
                when(col("own").isNull(), col("shared.rule")).alias("alias_rule"),
            )
        )
    joined = left_join_results(pages, verdicts, "url")
    return joined.withColumns(
        {
            "host": _extract_host(url),
            "path": _extract_path(url),
            "verdict": coalesce("verdict", lit(ALLOW)),
        }
    )


def _extract_host(url: Column) -> Column:
    return lower_ascii(regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1))


def _extract_path(url: Column) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2)


def _normalize_url(url: Column) -> Column:
    host = regexp_replace(_extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    query = regexp_replace(
        regexp_extract(url, _URL_PATTERN, 3), _TRACKING_PARAM_PATTERN, ""
    )
    return concat(host, rtrim(_extract_path(url), lit("/")), rtrim(query, lit("?&")))


def _extract_alias_targets(html: Column) -> Column:
    """Extract the unresolved targets of a page's first canonical link and first meta refresh tag."""

    def extract_targets(markup: Column) -> Column:
        patterns = (
            (_CANONICAL_TAG_PATTERN, _CANONICAL_TARGET_PATTERN),
            (_REFRESH_TAG_PATTERN, _REFRESH_TARGET_PATTERN),
        )
        matches = (
            regexp_extract(regexp_extract(markup, tag, 0), target, 1)
            for tag, target in patterns
        )
        return array(*(replace(target, lit("&amp;"), lit("&")) for target in matches))

    return array_remove(
        flatten(
            transform(
                array(regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, "")),
                extract_targets,
            )
        ),
        "",
    )


def _resolve_url(target: Column, base: Column) -> Column:
    """Resolve a link to an absolute URL. Return null for links without a host, such as ``mailto:``."""
    origin = regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    base_dir = concat(regexp_extract(_extract_path(base), "^(.*)/", 1), lit("/"))
    prefix = when(target.startswith("/"), "").otherwise(base_dir)
    path, suffix = (
        regexp_extract(concat(prefix, target), r"(?s)^/([^?#]*)(.*)", group)
        for group in (1, 2)
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*\z", "")
        return (
            when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(concat(acc, lit("/"), segment))
        )

    return (
        when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(
            target.isNull()
            | (target == "")
            | target.rlike(r"^([A-Za-z][A-Za-z0-9+.-]*:|#)"),
            None,
        )
        .when(target.startswith("//"), concat(substring_index(base, "//", 1), target))
        .when(target.startswith("?"), concat(origin, _extract_path(base), target))
        .otherwise(
            concat(origin, aggregate(split(path, "/"), lit(""), apply_segment), suffix)
        )
    )


def _with_best_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct ``url`` with the ``verdict`` and ``rule`` of its best match in the struct ``own``."""
    valid_rules = rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        lower_ascii(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    max_labels = valid_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    label_counts = sequence(lit(1), least(size(split("host", r"\.")), lit(max_labels)))
    domains = transform(
        label_counts,
        lambda count: array_join(F.slice(split("host", r"\."), -count, count), "."),
    )
    parsed = urls.select(
        "url",
        _extract_host(col("url")).alias("host"),
        _extract_path(col("url")).alias("path"),
    )
    host_suffixes = parsed.select("url", "path", explode(domains).alias("suffix"))
    join_condition = (col("suffix") == col("domain")) & col("path").startswith(
        col("prefix")
    )
    joined = host_suffixes.join(valid_rules, join_condition, "left")
    name = concat("domain", "prefix")
    ranked = when(
        name.isNotNull(),
        struct(-length(name), struct("verdict", name.alias("rule")).alias("own")),
    )
    return joined.groupBy("url").agg(F.min(ranked)["own"].alias("own"))
