"""Host-level quality filtering: hosts with higher failure rates are filtered more strictly.

Each host's failure rate is shrunk towards the mean across hosts using a beta prior estimated from
the corpus, so that a small host is not rejected because of a few bad pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.steps import materialize
from kerbline.llm.text_statistics import text_statistics

TRUSTED = "trusted"
SUSPECT = "suspect"
REJECTED = "rejected"

# Captures the host of a URL or bare name, excluding any scheme, user info, "www.", port or path.
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
)

# Bounds on the prior's effective sample size, in documents.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 10_000.0


@dataclass(frozen=True)
class TextRules:
    """Thresholds for document quality rules and host failure rates."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    max_trusted_rate: float = 0.1
    max_suspect_rate: float = 0.5

    def base_failures(self) -> dict[str, Column]:
        """Return the failure conditions that reject a document regardless of its host."""
        return {
            "too_short": F.col("n_words") < self.min_words,
            "repetitive": _exceeds_percent(
                "n_repeat_words", self.max_repeat_percent, "n_words"
            ),
        }

    def failures(self) -> dict[str, Column]:
        """Return all failure conditions, used to rate hosts and filter suspect hosts' documents."""
        return self.base_failures() | {
            "symbols": _exceeds_percent(
                "n_symbols", self.max_symbol_percent, "word_chars"
            ),
            "duplicate_lines": _exceeds_percent(
                "n_dup_lines", self.max_dup_line_percent, "n_lines"
            ),
        }


def _exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
    return 100 * F.col(count_col) > percent * F.col(total_col)


def extract_host(address: Column) -> Column:
    """Extract the lowercase host from a URL or source name, or an empty string if there is none."""
    return F.regexp_extract(
        F.lower(F.coalesce(address.cast("string"), F.lit(""))), _HOST_PATTERN, 1
    )


def apply_host_rules(
    docs: DataFrame, rules: TextRules = TextRules(), address_col: str = "source"
) -> DataFrame:
    """Return each document's `doc_id`, text statistics, failed rules, host metrics and `kept` flag.

    Documents from trusted hosts must pass the base rules, those from suspect hosts must pass all
    rules, and those from rejected hosts are never kept. Null and empty texts fail as too short.
    Documents without an address get an empty host, which is always suspect. Duplicate rows are
    counted and returned once per occurrence. Other input columns are ignored.
    """
    statistics = text_statistics(docs.sparkSession).alias("statistics")
    failed_rules = [
        F.when(condition, F.lit(name)) for name, condition in rules.failures().items()
    ]
    checked_docs = materialize(
        docs.select(
            "doc_id", extract_host(F.col(address_col)).alias("host"), statistics
        )
        .select("doc_id", "host", "statistics.*")
        .withColumn("base_failed", F.greatest(*rules.base_failures().values()))
        .withColumn("failed_rules", F.concat_ws(",", *failed_rules)),
        "checked-documents",
    )
    hosts = materialize(classify_hosts(checked_docs, rules), "host-verdicts")
    should_keep = (
        F.when(F.col("host_verdict") == TRUSTED, ~F.col("base_failed"))
        .when(F.col("host_verdict") == SUSPECT, F.col("failed_rules") == "")
        .otherwise(False)
    )
    return checked_docs.join(hosts, "host").withColumn("kept", should_keep)


def classify_hosts(checked_docs: DataFrame, rules: TextRules) -> DataFrame:
    """Compute the document count, failure count, smoothed failure rate and verdict per `host`."""
    hosts = checked_docs.groupBy("host").agg(
        F.count("*").alias("host_documents"),
        F.count_if(F.col("failed_rules") != "").alias("host_failures"),
    )
    has_host = F.col("host") != ""
    alpha, beta = fit_beta_prior(hosts.filter(has_host))
    smoothed_rate = (F.col("host_failures") + alpha) / (
        F.col("host_documents") + alpha + beta
    )
    verdict = (
        F.when(has_host & (smoothed_rate <= rules.max_trusted_rate), TRUSTED)
        .when(has_host & (smoothed_rate > rules.max_suspect_rate), REJECTED)
        .otherwise(SUSPECT)
    )
    return hosts.withColumns(
        {"host_failure_rate": smoothed_rate, "host_verdict": verdict}
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' true failure rates by the method of moments.

    Hosts are weighted equally, so a very large host cannot dominate the prior. The expected
    sampling variance is subtracted; a lower residual variance gives a stronger prior.
    """
    rate = F.col("host_failures") / F.col("host_documents")
    mean, variance, sampling_noise = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("host_documents"))
    ).first()
    if mean is None:
        return 1.0, 1.0
    strength = _MIN_STRENGTH
    if variance is not None and 0 < mean < 1 and sampling_noise < 1:
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        strength = max(1 / max(correlation, 1 / (_MAX_STRENGTH + 1)) - 1, _MIN_STRENGTH)
    return mean * strength, (1 - mean) * strength
