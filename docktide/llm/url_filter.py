"""Allow or block pages using URL rules, and propagate each verdict to the page's aliases.

A blocked page is often reachable through another URL, such as a short link that redirects to it or a mirror that
declares it canonical. Redirects and canonical links form a URL graph in which each connected component represents
one page. An explicit rule always takes precedence for the URL it matches. A URL with no matching rule is blocked if
a rule blocks one of its aliases, unless another rule explicitly allows one.
"""

import re
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.llm.components import find_connected_components, add_component_labels
from docktide.llm.joins import size_aware_lookup_join
from docktide.llm.markup import parse_attributes, tokenize_html
from docktide.session import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "action string, host string, path string"

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAMETER_PATTERN = "^(utm_[a-z]+|fbclid|gclid)="
_REFRESH_TARGET_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    keep_cols: tuple[str, ...] = ("page_id",),
) -> DataFrame:
    """Return each page's ``host``, ``path``, ``rule`` and ``verdict``, with ``keep_cols`` in a ``page`` struct.

    ``rules`` must follow ``RULE_SCHEMA``; see ``match_url_rules``. Links are read from each page's ``html`` and from
    ``redirects``, a two-column table of the source and target URLs of crawler redirects. Link targets do not have to
    be in ``pages``. ``alias_group`` is the minimum URL in the page's connected component. ``decided_by`` is ``rule``,
    ``alias``, or ``default`` when neither applies and the page is allowed.

    A URL that is null or lacks ``://`` has an empty host and path, has no aliases, and is allowed. A page with null
    HTML has no links. Duplicate rows get the same verdict, other columns are never read, and empty input returns no
    rows.
    """
    parsed = materialize(
        pages.select(
            F.struct(*keep_cols).alias("page"), "url", _alias_targets().alias("targets")
        )
    )
    links = parsed.select("url", F.explode("targets").alias("target"))
    links = links if redirects is None else links.union(redirects)

    page_urls = parsed.select("page", "url", F.lit(True).alias("is_page"))
    link_urls = links.select(
        F.explode(F.array("url", "target")).alias("url")
    ).distinct()
    matched = match_url_rules(
        page_urls.unionByName(link_urls, allowMissingColumns=True), rules
    )
    labels = find_connected_components(
        links.select(normalize_url(F.col("url")), normalize_url(F.col("target")))
    )
    labelled = materialize(
        add_component_labels(
            matched.withColumn("at", normalize_url(F.col("url"))), labels, "at", "url"
        )
    )

    # "allow" sorts before "block", so min() picks the action that takes precedence.
    actions = (
        labelled.filter("action is not null")
        .groupBy("component")
        .agg(F.min("action").alias("inherited"))
    )
    joined = size_aware_lookup_join(
        labelled.filter("is_page"), materialize(actions), ["component"], "url", "left"
    )
    decided_by = F.when(F.col("action").isNotNull(), "rule").when(
        F.col("inherited").isNotNull(), "alias"
    )
    return joined.select(
        "page",
        "host",
        "path",
        "rule",
        F.coalesce("action", "inherited", F.lit(ALLOW)).alias("verdict"),
        decided_by.otherwise("default").alias("decided_by"),
        F.col("component").alias("alias_group"),
    )


def match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each URL's ``host`` and ``path``, plus the best matching ``rule`` and its ``action`` (null if unmatched).

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule wins, with
    ties going to allow rules and then to the longer host. A null rule path is treated as empty, and rules with no host
    or an unknown action are ignored. Rules are looked up by joining on host, so they can cover any number of hosts.
    """
    rules = rules.filter(F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != ""))
    rules = rules.select(
        _ascii_lower(F.col("host")).alias("suffix"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "action",
    )
    rule_name = F.concat("suffix", "prefix")
    priority = (
        F.length(rule_name).alias("length"),
        (F.col("action") == ALLOW).alias("allows"),
        F.length("suffix").alias("depth"),
    )
    rule_entry = F.struct(*priority, rule_name.alias("rule"), "prefix", "action")
    rules_by_host = materialize(
        rules.groupBy("suffix").agg(F.collect_set(rule_entry).alias("entries"))
    )
    max_labels = rules_by_host.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0]

    parsed = urls.withColumns(
        {
            "host": _ascii_lower(_url_part(F.col("url"), 1)),
            "path": _url_part(F.col("url"), 2),
        }
    )
    suffixes = F.array(
        *(F.substring_index("host", ".", -1 - i) for i in range(max_labels or 1))
    )
    hosts = (
        parsed.select("host")
        .distinct()
        .withColumn("suffix", F.explode(F.array_distinct(suffixes)))
    )
    hosts = size_aware_lookup_join(hosts, rules_by_host, ["suffix"], "host", "inner")
    hosts = materialize(
        hosts.groupBy("host").agg(F.flatten(F.collect_list("entries")).alias("entries"))
    )

    best_rule = F.array_max(
        F.filter("entries", lambda rule: F.col("path").startswith(rule["prefix"]))
    )
    matched = size_aware_lookup_join(parsed, hosts, ["host"], "url", "left").withColumn(
        "best", best_rule
    )
    return matched.select(*parsed.columns, "best.rule", "best.action")


def normalize_url(url: Column) -> Column:
    """Normalize a URL by removing its scheme, user info, default port, fragment and tracking parameters."""
    host = F.regexp_replace(
        _ascii_lower(_url_part(url, 1)), r"^.*@|\.?(:80|:443)?$", ""
    )
    path = F.coalesce(F.nullif(_url_part(url, 2), F.lit("")), F.lit("/"))
    query = F.array_join(
        F.filter(
            F.split(_url_part(url, 3), "&"),
            lambda param: ~param.rlike(_TRACKING_PARAMETER_PATTERN),
        ),
        "&",
    )
    return F.when(
        host != "", F.concat_ws("?", F.concat(host, path), F.nullif(query, F.lit("")))
    )


def extract_aliases(url: str, html: str) -> list[str]:
    """Return the absolute target URLs of a page's canonical links and meta refresh redirects."""
    targets = []
    for _, tag, is_closing, raw_attrs in tokenize_html(html):
        attrs = (
            parse_attributes(raw_attrs)
            if tag in ("link", "meta") and not is_closing
            else {}
        )
        if "canonical" in attrs.get("rel", "").lower().split():
            targets.append(attrs.get("href", ""))
        elif attrs.get("http-equiv", "").lower() == "refresh":
            if match := _REFRESH_TARGET_PATTERN.match(attrs.get("content", "")):
                targets.append(match[1])
    return [
        absolute_url
        for target in targets
        if (absolute_url := _resolve_url(url, target.strip()))
    ]


def _alias_targets() -> Column:
    """Build a column of each page's alias URLs, parsing only HTML that contains "canonical" or "http-equiv"."""

    def extract_targets(urls: pa.Array, bodies: pa.Array) -> pa.Array:
        pages = (
            [(value.as_py() or b"").decode(errors="replace") for value in page]
            for page in zip(urls, bodies)
        )
        return pa.array(
            [extract_aliases(url, html) for url, html in pages], pa.list_(pa.string())
        )

    candidate_html = F.when(
        F.col("html").rlike("(?i)canonical|http-equiv"), F.col("html")
    )
    return F.arrow_udf(extract_targets, "array<string>")(
        F.col("url").cast("binary"), candidate_html.cast("binary")
    )


def _resolve_url(base: str, target: str) -> str | None:
    try:
        return urljoin(base, target)
    except ValueError:
        return None


def _url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
