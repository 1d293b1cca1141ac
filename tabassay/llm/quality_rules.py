"""Document-level and host-level quality filters, implemented with built-in DataFrame functions only.

If a host fails the rules most of the time, its remaining documents are rejected too. Failure rates from small
samples are noisy, so each host's rate is shrunk towards a beta prior fitted across all hosts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    try_parse_url,
)

from tabassay.functions.frames import aggregate
from tabassay.functions.joins import lookup_join
from tabassay.functions.sql import quoted
from tabassay.llm.batches import text_or_empty
from tabassay.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Lower and upper bounds on the prior's effective sample size, in documents.
LEAST_PRIOR_STRENGTH = 2.0
MOST_PRIOR_STRENGTH = 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document; the next three only affect its host's failure rate.

    A host is rejected when its smoothed pass rate is below `least_pass_ratio` times the mean pass rate across hosts.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    most_symbol_percent: int = 10
    most_duplicate_line_percent: int = 30
    mean_word_length: tuple[int, int] = (3, 12)
    least_pass_ratio: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior over host failure rates, parameterised by its mean and effective sample size in documents."""

    mean: float
    strength: float

    def shrunk_rate(self, n_failures: Column, n_documents: Column) -> Column:
        return (n_failures + self.mean * self.strength) / (n_documents + self.strength)


def evaluate_documents(
    documents: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    source_col: str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return one row per input row with its text statistics and its document-level and host-level filter results.

    The columns in `carry` are passed through in the `document` struct, followed by `host`, the columns from
    `compute_text_statistics`, `base_failed` (too short or too repetitive), `host_rate`, `host_rejected` and `kept`
    (passed both filters).

    `source_col` names a column of host names or URLs. Documents without a host are checked against the document rules
    only. Null or empty text has no words and fails. Duplicate rows each count towards their host and each get a result.
    """
    source = col(quoted(source_col)).cast("string")
    host = regexp_replace(
        lower(coalesce(try_parse_url(source, lit("HOST")), source)), r"^www\.", ""
    )
    texts_df = documents.select(
        struct(*map(quoted, carry)).alias("document"),
        host.alias("host"),
        text_or_empty(),
    )
    # Materialize before deriving the flags: filter pushdown would otherwise recompute the statistics for every word.
    stats_df = materialize(compute_text_statistics(texts_df))
    flagged_df = stats_df.withColumns(
        {
            "base_failed": _fails_document_rules(rules),
            "suspect": _fails_host_rules(rules),
        }
    )
    hosts_df = evaluate_hosts(flagged_df, rules).select(
        "host", "host_rate", "host_rejected"
    )
    return lookup_join(flagged_df, hosts_df, ["host"], "left").selectExpr(
        *stats_df.columns,
        "base_failed",
        "host_rate",
        "host_rejected <=> true AS host_rejected",
        "NOT (base_failed OR host_rejected <=> true) AS kept",
    )


def compute_text_statistics(df: DataFrame) -> DataFrame:
    """Replace the non-null `text` column with word, symbol and line counts.

    `word_chars` counts code points in words, `n_lines` counts non-blank lines, and `n_dup_lines` counts those that
    duplicate an earlier line. `n_repeat_words` counts the words covered by word trigrams that occur more than once.
    """
    passthrough_cols = [quoted(name) for name in df.columns if name != "text"]
    tokenized_df = df.select(
        *passthrough_cols,
        regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count("text", lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
    )
    counts_df = tokenized_df.selectExpr(
        *passthrough_cols,
        "bigint(size(words)) AS n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
        "n_symbols",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        """sort_array(transform(
               slice(words, 3, size(words)),
               (last, i) -> struct(concat_ws(' ', words[i], words[i + 1], last) AS words, i AS start)
           )) AS windows""",
    )
    # The trigrams are sorted, so duplicates are adjacent.
    repeated_trigrams = "filter(windows, (w, i) -> w.words = get(windows, i - 1).words OR w.words = get(windows, i + 1).words)"
    covered_positions = f"array_distinct(flatten(transform({repeated_trigrams}, w -> array(w.start, w.start + 1, w.start + 2))))"
    return counts_df.withColumn(
        "n_repeat_words", expr(f"bigint(size({covered_positions}))")
    ).drop("windows")


def evaluate_hosts(
    flagged_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate by host into `documents`, `failures` (of any rule), the smoothed `host_rate` and `host_rejected`."""
    hosts_df = materialize(
        aggregate(
            flagged_df.where("host IS NOT NULL"),
            ["host"],
            documents="count(*)",
            failures="count_if(base_failed OR suspect)",
        )
    )
    prior = fit_beta_prior(hosts_df)
    rate = prior.shrunk_rate(col("failures"), col("documents"))
    return hosts_df.withColumns(
        {
            "host_rate": rate,
            "host_rejected": 1 - rate < rules.least_pass_ratio * (1 - prior.mean),
        }
    )


def fit_beta_prior(hosts_df: DataFrame) -> BetaPrior:
    """Fit a beta prior to host failure rates by the method of moments, correcting for sampling variance in small hosts.

    Hosts are weighted equally, so a host with a large share of the corpus does not dominate the prior.
    """
    rate = "failures / documents"
    mean, variance, mean_inverse_size = hosts_df.selectExpr(
        f"avg({rate})", f"var_pop({rate})", "avg(1 / documents)"
    ).first()
    if not variance or mean_inverse_size == 1:
        return BetaPrior(mean or 0.0, MOST_PRIOR_STRENGTH)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    strength = 1 / correlation - 1 if correlation > 0 else MOST_PRIOR_STRENGTH
    return BetaPrior(
        mean, min(max(strength, LEAST_PRIOR_STRENGTH), MOST_PRIOR_STRENGTH)
    )


def _fails_document_rules(rules: QualityRules) -> Column:
    return expr(
        f"n_words < {rules.least_words} OR 100 * n_repeat_words > {rules.most_repeated_percent} * n_words"
    )


def _fails_host_rules(rules: QualityRules) -> Column:
    min_length, max_length = rules.mean_word_length
    return expr(f"""
        100 * n_symbols > {rules.most_symbol_percent} * word_chars
        OR 100 * n_dup_lines > {rules.most_duplicate_line_percent} * n_lines
        OR word_chars NOT BETWEEN {min_length} * n_words AND {max_length} * n_words
    """)
