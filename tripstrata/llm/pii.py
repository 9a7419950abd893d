"""PII detection by bootstrapped contextual extraction (based on Agichtein and Gravano, "Snowball").

Rule-based matches serve as seeds. The words around a seed, such as ``write to _``, form context
patterns. Patterns and the candidate identifiers they match form a bipartite graph, which is scored
iteratively: a pattern is trusted if many of its values are known PII, and a value is PII if trusted
patterns extract it. This finds identifiers that no rule covers, which in turn provide evidence for
more patterns. Only Spark built-ins are used, and the graph is never collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exp,
    explode,
    format_string,
    inline,
    lit,
    log1p,
    max_by,
    regexp_count,
    size,
    split,
    stack,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from tripstrata.llm.columns import (
    MAX_BROADCAST_ROWS,
    join_findings,
    bind,
    broadcast_if_small,
    row_key,
    extract_words,
)
from tripstrata.llm.pii_rules import sort_spans, first_matching_kind, rule_spans, span
from tripstrata.llm.spans import find_matches, replace_spans
from tripstrata.session import materialized

# Candidate identifiers: grouped digits, or six or more characters including a digit, _ or @.
_IDENTIFIER_MARKER = "[0-9_@]"
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}0-9_@.%+/-])(?:"
    r"\+?\(?[0-9][0-9 ().-]{4,}[0-9](?![\p{L}0-9_@/]|[.%+-][\p{L}0-9_])"
    r"|(?=[\p{L}.%+/-]*+[0-9_@])[\p{L}0-9_@.%+/-]{5,}[\p{L}0-9])"
)
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Iteration limit and thresholds for trusting a pattern.

    A pattern's confidence is ``known / (known + doubt * unknown + 1)`` over its distinct values, so
    an address repeated a million times counts once. Confidence must reach ``min_confidence``. At least
    ``min_specificity`` of the phrase's occurrences in the corpus must also be adjacent to an
    identifier, which excludes generic patterns like ``the _``.
    """

    iterations: int = 4
    min_confidence: float = 0.7
    doubt: float = 0.25
    min_specificity: float = 0.05


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig | None = None,
) -> DataFrame:
    """Add ``rule_spans`` and ``spans``: arrays of ``(kind, start, end)`` in code points, sorted by start.

    ``spans`` contains both rule-based and bootstrapped spans. Quoted, random-looking keys are seeds
    of kind ``secret``, and ``(kind, value)`` rows in ``seeds`` supply additional kinds. A value found
    by a pattern is flagged wherever it occurs, using the kind of its seeds with a ``_like`` suffix.

    Null or empty text has no spans. Rows with a null or duplicate ID are processed normally.
    """
    annotated = join_findings(
        docs, _find_pii_spans(docs, seeds, config or BootstrapConfig())
    )
    empty_spans = array().cast(_SPANS_TYPE)
    return annotated.withColumns(
        {name: coalesce(name, empty_spans) for name in ("rule_spans", "spans")}
    )


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig | None = None,
) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder such as ``[EMAIL]``.

    All rows and columns are preserved. Text without spans, including null text, is unchanged.
    """
    findings = _find_pii_spans(docs, seeds, config or BootstrapConfig()).drop(
        "rule_spans"
    )
    if findings.select(explode("spans")).count() <= MAX_BROADCAST_ROWS:
        findings = broadcast(findings)
    redacted = replace_spans(
        docs["text"],
        findings["spans"],
        lambda pii_span: format_string("[%s]", upper(pii_span["kind"])),
    )
    joined = docs.join(findings, row_key() == findings["key"], "left")
    return joined.select(
        *(redacted.alias(c) if c == "text" else docs[f"`{c}`"] for c in docs.columns)
    )


def _find_pii_spans(
    docs: DataFrame, seeds: DataFrame | None, config: BootstrapConfig
) -> DataFrame:
    """Return ``(key, rule_spans, spans)`` for documents with at least one span."""
    text = col("text")
    scanned = docs.filter(text.rlike(_IDENTIFIER_MARKER)).select(
        row_key().alias("key"),
        rule_spans(text).alias("rule_spans"),
        _extract_mentions(text).alias("mentions"),
    )
    scanned = materialized(scanned.dropDuplicates(["key"]), "identifier-mentions")
    mentions = scanned.select("key", inline("mentions"))

    all_seeds = mentions.select("value", col("seed_kind").alias("kind"))
    all_seeds = (
        all_seeds
        if seeds is None
        else all_seeds.unionByName(seeds.select("value", "kind"))
    )
    all_seeds = all_seeds.dropna().groupBy("value").agg(F.min("kind").alias("kind"))
    instances = bootstrap(
        _build_pattern_graph(docs, mentions, config), all_seeds, config
    )

    kind = when(col("is_seed"), col("kind")).otherwise(concat("kind", lit("_like")))
    inferred = mentions.filter(~col("by_rule")).join(instances, "value")
    inferred = inferred.groupBy("key").agg(
        collect_list(span(kind, struct("start", "end"))).alias("added")
    )
    rule_findings = scanned.filter(size("rule_spans") > 0).select("key", "rule_spans")
    all_spans = concat(*(coalesce(name, array()) for name in ("rule_spans", "added")))
    findings = rule_findings.join(inferred, "key", "full").withColumn(
        "spans", sort_spans(all_spans)
    )
    return materialized(findings.drop("added"), "spans")


def bootstrap(graph: DataFrame, seeds: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Propagate ``(value, kind)`` seed labels over a graph of distinct ``(pattern, value)`` edges.

    Returns ``(value, kind, score, is_seed)`` for seeds and for values extracted by trusted patterns.
    An extracted value's score is the probability that at least one of its patterns is correct
    (noisy-OR), and is used as its weight in the next iteration.
    """
    seeds = materialized(
        seeds.withColumns({"score": lit(1.0), "is_seed": lit(True)}), "seeds"
    )
    value_counts = graph.groupBy("pattern").agg(count("*").alias("values"))
    instances, n_trusted = seeds, 0
    for _ in range(config.iterations):
        labelled_edges = graph.join(instances, "value")
        votes = labelled_edges.groupBy("pattern", "kind").agg(
            F.sum("score").alias("votes")
        )
        patterns = votes.groupBy("pattern").agg(
            F.sum("votes").alias("known"),
            max_by("kind", struct("votes", "kind")).alias("kind"),
        )
        known = col("known")
        confidence = known / (known + config.doubt * (col("values") - known) + 1)
        scored = patterns.join(value_counts, "pattern").withColumn(
            "confidence", confidence
        )
        trusted = materialized(
            scored.filter(col("confidence") >= config.min_confidence), "patterns"
        )
        prev_n_trusted = n_trusted
        n_trusted = trusted.count()
        if n_trusted == prev_n_trusted:
            break
        extracted = (
            graph.join(trusted, "pattern")
            .groupBy("value")
            .agg(
                max_by("kind", struct("confidence", "kind")).alias("kind"),
                (1 - exp(F.sum(log1p(-col("confidence"))))).alias("score"),
                lit(False).alias("is_seed"),
            )
        )
        discovered = extracted.join(seeds, "value", "left_anti")
        instances = materialized(seeds.unionByName(discovered), "instances")
    return instances


def _extract_mentions(text: Column) -> Column:
    """Extract candidate identifiers with their seed kind, if any, and their context patterns."""

    def build_mention(match: Column) -> Column:
        patterns = concat(
            _context_patterns(match, "before"), _context_patterns(match, "after")
        )
        return bind(
            first_matching_kind(match["value"]),
            lambda kind: struct(
                *(match[field].alias(field) for field in ("start", "end", "value")),
                kind.isNotNull().alias("by_rule"),
                coalesce(kind, when(_is_quoted_key(match), "secret")).alias(
                    "seed_kind"
                ),
                patterns.alias("patterns"),
            ),
        )

    return transform(find_matches(text, _CANDIDATE_PATTERN, lit(True)), build_mention)


def _context_patterns(match: Column, side: str) -> Column:
    """Return ``(side, phrase)`` patterns for the hashed unigram and bigram adjacent to a match."""

    def build_patterns(words: Column) -> Column:
        phrase_hashes = [
            xxhash64(F.slice(words, -n if side == "before" else 1, n)) for n in (1, 2)
        ]
        patterns = [
            struct(lit(side).alias("side"), phrase.alias("phrase"))
            for phrase in phrase_hashes
        ]
        return F.slice(array(*patterns), 1, size(words))

    return bind(extract_words(match[side]), build_patterns)


def _is_quoted_key(match: Column) -> Column:
    """Check for a long quoted string with enough distinct characters to resemble a random key."""
    value = match["value"]
    is_quoted = match["before"].rlike("[\"']$") & match["after"].rlike("^[\"']")
    has_diverse_chars = size(array_distinct(split(value, ""))) >= 15
    has_digits = regexp_count(value, lit("[0-9]")) >= 4
    return (
        is_quoted & value.rlike("^[A-Za-z0-9_]{32,}$") & has_digits & has_diverse_chars
    )


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return distinct ``(pattern, value)`` edges for patterns that can meet the configured thresholds."""
    occurrences = mentions.select(explode("patterns").alias("pattern"), "value")
    edges = materialized(
        occurrences.groupBy("pattern", "value").count(), "pattern-edges"
    )
    patterns = edges.groupBy("pattern").agg(
        count("*").alias("values"), F.sum("count").alias("fills")
    )
    max_confidence = col("values") / (col("values") + 1)
    candidates = materialized(
        patterns.filter(max_confidence >= config.min_confidence), "patterns"
    )

    words = docs.select(extract_words(col("text")).alias("word"))
    next_words = F.slice("word", 2, size("word")).alias("next")
    bigrams = words.select(inline(arrays_zip("word", next_words)))
    ngram_hashes = xxhash64("word"), when(
        col("next").isNotNull(), xxhash64("word", "next")
    )
    phrases = bigrams.select(stack(lit(2), *ngram_hashes).alias("phrase"))
    phrase_keys = broadcast_if_small(
        candidates.select("pattern.phrase"), MAX_BROADCAST_ROWS
    )
    counts = (
        phrases.join(phrase_keys, "phrase", "left_semi")
        .groupBy("phrase")
        .agg(count("*").alias("uses"))
    )
    pattern_stats = candidates.join(counts, col("pattern.phrase") == col("phrase"))
    specific_patterns = pattern_stats.filter(
        col("fills") >= config.min_specificity * col("uses")
    )
    specific_patterns = materialized(
        specific_patterns.select("pattern"), "specific-patterns"
    )
    return materialized(
        edges.drop("count").join(specific_patterns, "pattern"), "pattern-graph"
    )
