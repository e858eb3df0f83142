"""PII detection using regex rules and context patterns bootstrapped from the rule matches.

Rules match email addresses, IP addresses, card numbers and phone numbers, which serve as seeds.
The one or two words before or after a seed are *patterns*, and any identifier-like token is an
*instance*. Confidence is propagated iteratively over their bipartite graph: a pattern gets the
smoothed mean of its instances, and an instance the maximum of its patterns. A context such as
"reach me at" thus reveals identifiers that no rule matches, which in turn reveal more contexts
(Agichtein and Gravano, "Snowball", 2000; Pantel and Pennacchiotti, "Espresso", 2006).

Only DataFrame operations are used. The graph has one edge per distinct (pattern, instance) pair,
so duplicate texts neither add support nor cause skew. Null texts are treated as empty strings.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    forall,
    inline,
    isnotnull,
    left,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sha2,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from annals.llm.rows import as_text, get_unused_column_name
from annals.llm.spans import find_all, let, replace_spans
from annals.operators.joins import fits_broadcast, prepare_lookup_table
from annals.runtime.scratch import materialize

DISCOVERED_KIND = "identifier"


@dataclass(frozen=True)
class PiiRule:
    """A detection rule for one kind of PII: a regex ``pattern`` and a validator for its matches.

    ``clue`` is a cheaper prefilter regex that must match every text that ``pattern`` matches.
    """

    kind: str
    clue: str
    pattern: str
    is_valid: Callable[[Column], Column]


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern. Propagation runs to convergence unless ``rounds`` caps it.

    A pattern needs at least ``min_support`` distinct known instances and a mean instance confidence
    of ``min_confidence``, smoothed with one extra unknown instance. At least ``min_specificity`` of
    its occurrences must be adjacent to an instance, which excludes stop words like "the" or "of".
    """

    rounds: int | None = None
    min_support: int = 3
    min_confidence: float = 0.5
    min_specificity: float = 0.3

    def __post_init__(self) -> None:
        if self.rounds is not None and self.rounds < 1:
            raise ValueError(
                "bootstrapping takes at least one round; rule_spans needs none"
            )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        term = digit.cast("int") * (1 + index_from_right % 2)
        return when(term > 9, term - 9).otherwise(term)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(length(_extract_digits(value)).between(14, 19), passes_luhn)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


# The possessive quantifiers and lookbehinds do not change what matches. They prevent a long run of
# letters or digits from overflowing the stack or being rescanned from every position.
RULES = (
    PiiRule(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    PiiRule("ip", r"\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    PiiRule("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card),
    PiiRule("phone", r"\+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)
KINDS = (*(rule.kind for rule in RULES), DISCOVERED_KIND)

# Matches groups of digits, or a word containing a digit, underscore or at sign.
_INSTANCE_PATTERN = (
    r"(?<![\p{L}\p{N}._%+@-])(?:"
    r"[+(]?[0-9](?:[ ()./-]{0,2}+[0-9]){5,24}+(?![\p{L}_]|[.-]?+\p{L}*+@)"
    r"|(?=[\p{L}.%+-]*+[0-9_@])@?[\p{L}\p{N}]++(?:[._%+@-]++[\p{L}\p{N}]++)*+)"
)
_MIN_INSTANCE_LENGTH = 6
_CONTEXT_CHARS = 64


def rule_spans(text: Column) -> Column:
    """Return rule matches as (``start``, ``end``, ``kind``) spans, sorted by start, then rule.

    Each rule takes its leftmost non-overlapping matches and drops those that fail validation.
    """

    def match_rule(rule: PiiRule) -> Column:
        valid_matches = F.filter(
            find_all(text, rule.pattern), lambda m: rule.is_valid(m["value"])
        )
        spans = transform(
            valid_matches, lambda m: _build_span(m["start"], m["end"], rule.kind)
        )
        return when(text.rlike(rule.clue), spans).otherwise(array())

    spans = _sort_spans(concat(*map(match_rule, RULES)))
    return when(text.rlike("[0-9@]"), spans).otherwise(array())


def detect_pii(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add or replace a ``spans`` column with the PII found in the full ``text`` of each row.

    Spans include the ``rule_spans`` and, with kind ``identifier``, every mention of a discovered
    instance, even outside a trusted context. Offsets are in code points, ends are exclusive, and
    spans of different kinds may overlap. Identical texts get identical spans regardless of id.
    Other columns are preserved.
    """
    texts = docs.select(as_text("text").alias("text"))
    mentions = materialize(_extract_mentions(texts), "mentions")
    discovered = _propagate_confidence(mentions, texts, config)[1].filter("NOT is_seed")

    temp_col = get_unused_column_name(docs)
    discovered_spans = (
        mentions.join(discovered, "instance", "left_semi")
        .groupBy("text_key")
        .agg(
            collect_set(_build_span(col("start"), col("end"), DISCOVERED_KIND)).alias(
                "spans"
            )
        )
        .select(struct("text_key", "spans").alias(temp_col))
    )
    join_condition = _hash_text(as_text("text")) == col(temp_col)["text_key"]
    spans = concat(
        let(as_text("text"), rule_spans), coalesce(col(temp_col)["spans"], array())
    )
    joined = docs.join(
        prepare_lookup_table(discovered_spans, "discovered-spans"),
        join_condition,
        "left",
    )
    return joined.withColumn("spans", _sort_spans(spans)).drop(temp_col)


def redact(docs: DataFrame, config: BootstrapConfig = BootstrapConfig()) -> DataFrame:
    """Replace each ``detect_pii`` span in ``text`` with a marker for its kind, e.g. ``[EMAIL]``.

    Overlapping spans merge into one marker. Null texts, other columns and all rows are preserved.
    """
    row_col = get_unused_column_name(docs)
    detected = detect_pii(docs.select(struct("*").alias(row_col), "text"), config)
    text = replace_spans(
        make_valid_utf8("text"),
        col("spans"),
        lambda span: concat(lit("["), upper(span["kind"]), lit("]")),
    )
    return detected.select(col(row_col).withField("text", text).alias(row_col)).select(
        f"{row_col}.*"
    )


def find_trusted_patterns(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return the context patterns that ``detect_pii`` uses, for manual review.

    Columns are ``side`` (before or after the instance), ``phrase``, ``support`` and ``confidence``.
    """
    texts = docs.select(as_text("text").alias("text"))
    return _propagate_confidence(
        materialize(_extract_mentions(texts), "mentions"), texts, config
    )[0]


def _propagate_confidence(
    mentions: DataFrame, texts: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns and the known instances, each with its ``confidence``.

    Confidences never decrease, stay below one and are rounded to nine decimals, so they converge,
    and an unchanged total signals convergence. An iteration that adds no pattern is not enough to
    stop: confidences that are still increasing can push another pattern over the threshold later.
    """
    edges = _build_filtered_edges(mentions, texts, config)
    seeds = mentions.filter("is_seed").select(
        "instance", lit(1.0).alias("confidence"), "is_seed"
    )
    instances, previous_stats = seeds.distinct(), None
    # Decimal sums are order-independent, which keeps the threshold checks deterministic.
    confidence_sum = F.sum(col("confidence").cast("decimal(10, 9)"))
    for _ in islice(count(), config.rounds):
        patterns = (
            edges.join(instances.drop("is_seed"), "instance", "left")
            .groupBy("side", "phrase")
            .agg(
                F.count("confidence").alias("support"),
                (confidence_sum.cast("double") / (F.count("*") + 1)).alias(
                    "confidence"
                ),
            )
            .filter(col("support") >= config.min_support)
            .filter(col("confidence") >= config.min_confidence)
        )
        patterns = materialize(patterns, "patterns")
        num_patterns, total_confidence = patterns.agg(
            F.count("*"), confidence_sum
        ).first()
        if not num_patterns or (num_patterns, total_confidence) == previous_stats:
            break
        previous_stats = num_patterns, total_confidence
        propagated = edges.join(patterns, ["side", "phrase"]).select(seeds.columns)
        instances = seeds.unionByName(propagated).groupBy("instance", "is_seed")
        instances = materialize(
            instances.agg(F.max("confidence").alias("confidence")), "instances"
        )
    return patterns, instances


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return each occurrence of an ``instance`` with its offsets and surrounding ``patterns``."""
    text, value = col("text"), col("value")
    matches = (
        texts.filter(text.rlike("[0-9_@]"))
        .select(_hash_text(text).alias("text_key"), "text")
        .select("text_key", inline(find_all(text, _INSTANCE_PATTERN)))
        .filter(length(value) >= _MIN_INSTANCE_LENGTH)
        .withColumn("before", _extract_words(right("before", lit(_CONTEXT_CHARS))))
        .withColumn("after", _extract_words(left("after", lit(_CONTEXT_CHARS))))
    )

    def build_pattern(side: str, start: int, num_words: int) -> Column:
        phrase = array_join(F.slice(side, start, num_words), " ").alias("phrase")
        return when(size(side) >= num_words, struct(lit(side).alias("side"), phrase))

    patterns = [build_pattern("before", -n, n) for n in (1, 2)] + [
        build_pattern("after", 1, n) for n in (1, 2)
    ]
    return matches.select(
        "text_key",
        "start",
        "end",
        value.alias("instance"),
        (size(rule_spans(value)) > 0).alias("is_seed"),
        array_compact(array(*patterns)).alias("patterns"),
    )


def _build_filtered_edges(
    mentions: DataFrame, texts: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Build pattern-instance edges, dropping patterns with too few instances or low specificity."""
    edges = (
        mentions.select("instance", "is_seed", inline("patterns"))
        .groupBy("side", "phrase", "instance", "is_seed")
        .agg(F.count("*").alias("mentions"))
    )
    edges = materialize(edges, "edges")
    patterns = (
        edges.groupBy("side", "phrase")
        .agg(F.count("*").alias("instances"), F.sum("mentions").alias("mentions"))
        .filter(col("instances") >= config.min_support)
        .withColumn("phrase_hash", xxhash64(split("phrase", " ")))
    )
    patterns = materialize(patterns, "candidate-patterns")
    phrases = _hash_phrases(texts)
    if fits_broadcast(patterns):
        # Prefilter so that only candidate phrases are counted. Either way, only counts are shuffled.
        phrases = phrases.join(broadcast(patterns), "phrase_hash", "left_semi")
    occurrences = phrases.groupBy("phrase_hash").agg(F.count("*").alias("occurrences"))
    specific_patterns = occurrences.join(patterns, "phrase_hash").filter(
        col("mentions") >= config.min_specificity * col("occurrences")
    )
    specific_patterns = prepare_lookup_table(
        specific_patterns.select("side", "phrase"), "specific-patterns"
    )
    return edges.join(specific_patterns, ["side", "phrase"], "left_semi")


def _hash_phrases(texts: DataFrame) -> DataFrame:
    """Return one ``phrase_hash`` row per unigram and bigram occurrence in the texts."""
    pairs = let(
        _extract_words(col("text")),
        lambda words: arrays_zip(words, F.slice(words, 2, size(words))),
    )
    pairs = texts.select(inline(pairs)).toDF("word", "following")
    hashes = xxhash64("word"), when(
        isnotnull("following"), xxhash64("word", "following")
    )
    return pairs.select(stack(lit(2), *hashes).alias("phrase_hash"))


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}++"), 0)


def _hash_text(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _build_span(start: Column, end: Column, kind: str) -> Column:
    return struct(start.alias("start"), end.alias("end"), lit(kind).alias("kind"))


def _sort_spans(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        kind_rank = array_position(lit(list(KINDS)), span["kind"])
        return struct(span["start"], kind_rank, span.alias("span"))

    return sort_array(transform(spans, add_sort_key))["span"]
