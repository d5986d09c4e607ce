"""Document-level and host-level quality filters, implemented as Spark expressions.

If most of a host's documents fail the rules, all of its documents are rejected, since the rest tend to be
low-quality content that the rules miss. Small samples such as two failures out of two are unreliable, so each host's
failure rate is first shrunk towards the mean across hosts, using a beta prior estimated from all hosts.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.llm.expressions import index_range, let
from docktide.llm.joins import size_aware_lookup_join
from docktide.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3

# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document and host quality thresholds. A value exactly at a threshold passes."""

    min_words: int = 50
    max_repeat_words_pct: int = 50
    max_symbols_per_100_words: int = 25
    max_duplicate_lines_pct: int = 50
    mean_word_length: tuple[int, int] = (2, 20)
    max_host_failure_rate: float = 0.5


class BetaPrior(NamedTuple):
    """Pseudo-counts of failing (``alpha``) and passing (``beta``) documents added to each host's observed counts."""

    alpha: float
    beta: float


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    host: str = "source",
    carry: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Return one row per input row with a ``doc`` struct of the ``carry`` columns, text metrics and quality flags.

    The metrics come from ``compute_text_metrics``. ``broken_rules`` lists the rules that the text violates, and
    ``base_failed`` is true if it is too short or too repetitive. ``host_failure_rate`` is the domain's smoothed
    failure rate. A document is ``kept`` if it violates no rule and its domain is not ``host_rejected``.

    The ``host`` column may contain host names or URLs. Rows with a null or empty host are evaluated on text alone.
    Null or empty text has no words and fails. Duplicate rows are counted separately, ids may be null or duplicated,
    other columns are never read, and empty input returns no rows.
    """
    metrics_df = docs.select(
        F.struct(*carry).alias("doc"),
        extract_domain(F.col(host)).alias("domain"),
        F.inline(F.array(compute_text_metrics(F.col("text")))),
    )
    violations = _rule_violation_conditions(rules)
    rule_names = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in violations.items()))
    )
    base_failed = violations["too_short"] | violations["repetitive"]
    checked_df = materialize(
        metrics_df.withColumns({"broken_rules": rule_names, "base_failed": base_failed})
    )

    hosts_df = evaluate_hosts(checked_df, rules.max_host_failure_rate).drop(
        "n_docs", "n_failed"
    )
    df = size_aware_lookup_join(
        checked_df, hosts_df, ["domain"], "word_chars", "left"
    ).fillna(False, "host_rejected")
    return df.withColumn(
        "kept", (F.size("broken_rules") == 0) & ~F.col("host_rejected")
    )


def keep_quality_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all input columns regardless of their names."""
    return (
        evaluate_quality(docs, rules, host, carry=("*",)).filter("kept").select("doc.*")
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts over the full text, with words delimited by ASCII whitespace.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts the words covered by any repeated three-word window.
    """
    text = F.coalesce(text, F.lit(""))

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(_window_hashes(words), _count_words_in_repeats),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def extract_domain(host: Column) -> Column:
    """Extract the lowercase domain from a host name or URL, without user info, port or ``www.``. Null if absent."""
    name = F.regexp_extract(
        F.lower(host), r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#]*)", 1
    )
    return F.nullif(F.regexp_replace(name, r":\d+$", ""), F.lit(""))


def evaluate_hosts(checked_df: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return the document count, failure count, posterior mean failure rate and rejection flag for each ``domain``."""
    counts = F.count("*").alias("n_docs"), F.count_if(F.size("broken_rules") > 0).alias(
        "n_failed"
    )
    hosts_df = materialize(
        checked_df.filter("domain is not null").groupBy("domain").agg(*counts)
    )
    alpha, beta = fit_beta_prior(hosts_df)
    rate = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    return hosts_df.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > max_failure_rate}
    )


def fit_beta_prior(hosts_df: DataFrame) -> BetaPrior:
    """Fit the prior by the method of moments. Hosts are weighted equally so that a large one cannot dominate.

    The variance of the observed rates combines between-host variance and sampling noise. Only the between-host
    variance belongs in the prior: the smaller it is, the stronger the prior.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, noise = hosts_df.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if variance is None or noise == 1 or mean in (0, 1):
        # Between-host variance cannot be estimated from a single host, one document per host, or identical outcomes.
        mean, strength = mean or 0.0, min_strength
    else:
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        strength = (
            min(max(1 / correlation - 1, min_strength), max_strength)
            if correlation > 0
            else max_strength
        )
    return BetaPrior(mean * strength, (1 - mean) * strength)


def _rule_violation_conditions(rules: QualityRules) -> dict[str, Column]:
    n_words = F.col("n_words")
    min_mean_length, max_mean_length = rules.mean_word_length
    return {
        "too_short": n_words < rules.min_words,
        "repetitive": 100 * F.col("n_repeat_words")
        > rules.max_repeat_words_pct * n_words,
        "symbols": 100 * F.col("n_symbols") > rules.max_symbols_per_100_words * n_words,
        "duplicate_lines": 100 * F.col("n_dup_lines")
        > rules.max_duplicate_lines_pct * F.col("n_lines"),
        "word_length": ~F.col("word_chars").between(
            min_mean_length * n_words, max_mean_length * n_words
        ),
    }


def _window_hashes(words: Column) -> Column:
    starts = index_range(F.size(words) - (REPEAT_WINDOW - 1))
    return F.transform(
        starts,
        lambda i: F.xxhash64(*(words[i + offset] for offset in range(REPEAT_WINDOW))),
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count words in repeated windows. Sorting makes duplicates adjacent, keeping the cost near linear in text size."""

    def count_covered_words(ordered: Column) -> Column:
        matches = F.filter(
            index_range(F.size(ordered) - 1),
            lambda i: ordered[i]["hash"] == ordered[i + 1]["hash"],
        )
        offsets = [(j, offset) for j in (0, 1) for offset in range(REPEAT_WINDOW)]
        positions = F.transform(
            matches,
            lambda i: F.array(
                *(ordered[i + j]["start"] + offset for j, offset in offsets)
            ),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    indexed = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("hash"), start.alias("start")),
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(F.sort_array(indexed), count_covered_words)
    )
