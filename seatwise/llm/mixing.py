"""Mix a corpus to target weights, when documents belong to domains only in part.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior over the
domains. Its source is a second membership, and a certain one. Projected gradient descent then fits
a rate for every document, by least squares, so that the expected tokens of each domain and each
source meet their targets. All of it is DataFrame code; no Python runs in a task. Sources stay in
tables throughout, so there may be any number of them.
"""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from seatwise.frames import MAX_BROADCAST_BYTES, fits_broadcast, stack, sum_by
from seatwise.functions.columns import literal_array
from seatwise.llm.tasks import (
    join_text_metadata,
    row_key,
    checkpoint_to_storage,
    text_or_empty,
)
from seatwise.sources.scratch import materialise

# Documents of a source whose posteriors agree to this many decimals form a *cell*, with one rate.
_POSTERIOR_DIGITS = 2

_GIVEN_WEIGHTS_SCHEMA = (
    "array<struct<group: struct<kind: string, name: string>, given: double>>"
)


@dataclass(frozen=True)
class DomainClassifier:
    """Log priors per domain, and per word ``bucket`` the ``weights``: its log probabilities."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    buckets: int
    weights: DataFrame


@dataclass(frozen=True)
class MixtureConfig:
    """What to aim for. A group that given weights leave out is to have no tokens."""

    # Without weights, a group's is its share of all tokens to the power of ``exponent``.
    domain_weights: Mapping[str, float] | None = None
    source_weights: Mapping[str | None, float] | None = None
    exponent: float = 0.7
    # A rate above 1 repeats a document.
    max_rate: float = 4.0
    # By default, the size of the corpus, or less if the scarcest groups would exceed ``max_rate``.
    total_tokens: float | None = None
    # The fit ends when every group is this close to its target, as a share of its tokens.
    tolerance: float = 0.002
    max_steps: int = 60
    # The scarcest groups, up to this share of the mix together, do not limit its default size.
    # They give what ``max_rate`` allows; otherwise one stray document would shrink the whole mix.
    negligible_share: float = 0.01


@dataclass(frozen=True)
class MixResult:
    """``documents`` has a rate per document; ``groups`` shows how near the targets that comes."""

    # row_key, doc_id, source, n_tokens, posteriors, rate, copies
    documents: DataFrame
    # kind, name, tokens, target_tokens, expected_tokens
    groups: DataFrame


def _explode_word_buckets(
    docs: DataFrame, buckets: int, *keep: Column | str
) -> DataFrame:
    """A row per word, as blanks and line ends separate them, and one with a null for none."""
    spaced = F.replace(text_or_empty(), F.lit("\n"), F.lit(" "))
    words = docs.select(*keep, F.array_remove(F.split(spaced, " "), "").alias("word"))
    words = words.withColumn("word", F.explode_outer("word"))
    bucket = F.when(F.col("word").isNotNull(), F.pmod(F.hash("word"), F.lit(buckets)))
    return words.withColumn("bucket", bucket).drop("word")


def _string_array_literal(names: Iterable[str | None]) -> Column:
    return F.from_json(F.lit(json.dumps(list(names))), "array<string>")


def _deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """A number from 0 to 1 that depends only on its inputs, so a repeated task draws the same."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / (1 << 53)


def fit_domain_classifier(
    labelled: DataFrame,
    examples_per_domain: int = 2000,
    smoothing: float = 0.05,
    buckets: int = 1 << 16,
) -> DomainClassifier:
    """Learn from the ``text`` and ``domain`` of rows that have both.

    A domain with more rows than ``examples_per_domain`` is sampled down to about that many.
    ``smoothing`` is the share of a domain's probability that is spread evenly over all buckets.
    A model too large to broadcast is refused: the default ``buckets`` allow 256 domains.
    """
    rows = labelled.select("domain", "text").dropna()
    most = MAX_BROADCAST_BYTES // (4 * buckets)
    sizes = dict(
        rows.groupBy("domain").count().orderBy("domain").limit(most + 1).collect()
    )
    if len(sizes) > most:
        raise ValueError(f"more than {most} domains need fewer than {buckets} buckets")
    number = F.array_position(_string_array_literal(sizes), F.col("domain")) - 1
    size = literal_array(list(sizes.values()), "bigint")[number]
    sample = rows.where(_deterministic_uniform(0, "text") * size < examples_per_domain)

    words = _explode_word_buckets(sample, buckets, number.alias("number")).dropna()
    per_domain = F.array(
        *[F.count_if(F.col("number") == each) for each in range(len(sizes))]
    )
    counts = words.groupBy("bucket").agg(
        per_domain.cast("array<double>").alias("counts")
    )
    counts = checkpoint_to_storage(counts, "domain-words")
    totals = counts.select(F.posexplode("counts")).groupBy("pos").sum("col").collect()
    weights = F.zip_with(
        "counts",
        literal_array([max(total, 1) for _, total in sorted(totals)], "double"),
        lambda count, total: F.log1p(
            (1 - smoothing) * count / total * buckets / smoothing
        ),
    )
    weighted = counts.select("bucket", weights.cast("array<float>").alias("weights"))
    priors = tuple(math.log(size / sum(sizes.values())) for size in sizes.values())
    return DomainClassifier(tuple(sizes), priors, buckets, weighted)


def predict_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Per document: ``row_key``, ``source``, ``n_tokens`` (words) and ``posteriors``, by domain.

    A document without words gets the priors. Repeated rows are one document with the words of all.
    """
    words = _explode_word_buckets(docs, classifier.buckets, row_key(), "source")
    weighed = words.join(F.broadcast(classifier.weights), "bucket", "left")
    logits = [
        prior + F.zeroifnull(F.sum(F.col("weights")[number]))
        for number, prior in enumerate(classifier.log_priors)
    ]
    scored = weighed.groupBy("row_key", "source").agg(
        F.count("bucket").alias("n_tokens"),
        F.array(*logits).cast("array<double>").alias("odds"),
    )
    relative = F.transform("odds", lambda logit: F.exp(logit - F.array_max("odds")))
    scored = scored.withColumn("odds", relative)
    total = F.aggregate("odds", F.lit(0.0), lambda so_far, odds: so_far + odds)
    return scored.withColumn(
        "posteriors", F.transform("odds", lambda x: x / total)
    ).drop("odds")


def _group_key(kind: str, name: Column) -> Column:
    """The key of a domain or a source. As a struct, it joins even if the name is null."""
    return F.struct(F.lit(kind).alias("kind"), name.cast("string").alias("name")).alias(
        "group"
    )


def _cells(scored: DataFrame, domains: int) -> DataFrame:
    """Each cell's tokens, and the exact ``shares`` that the domains have in them."""
    tokens = F.sum("n_tokens")
    in_domains = [
        F.sum(F.col("n_tokens") * F.col("posteriors")[n]) for n in range(domains)
    ]
    shares = F.array(*[part / F.greatest(tokens, F.lit(1)) for part in in_domains])
    totals = tokens.alias("n_tokens"), shares.cast("array<double>").alias("shares")
    return checkpoint_to_storage(scored.groupBy("group", "cell").agg(*totals), "cells")


def _compute_token_contributions(
    cells: DataFrame, domains: Sequence[str], rate: Column
) -> DataFrame:
    """The ``tokens`` that each cell gives to each ``group``: to every domain, and to its source."""
    in_domains = F.zip_with(
        _string_array_literal(domains),
        "shares",
        lambda name, share: F.struct(_group_key("domain", name), share.alias("share")),
    )
    members = F.concat(
        in_domains, F.array(F.struct("group", F.lit(1.0).alias("share")))
    )
    shares = cells.select(F.inline(members), (F.col("n_tokens") * rate).alias("drawn"))
    return shares.select("group", (F.col("share") * F.col("drawn")).alias("tokens"))


def _with_group_weights(groups: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add each group's ``weight``; one without a whole token has none."""
    chosen = {"domain": mixture.domain_weights, "source": mixture.source_weights}
    chosen = {kind: weights for kind, weights in chosen.items() if weights is not None}
    entries = [
        {"group": {"kind": kind, "name": name}, "given": float(weight)}
        for kind, weights in chosen.items()
        for name, weight in weights.items()
    ]
    if any(entry["given"] < 0 for entry in entries):
        raise ValueError("weights must not be negative")
    weight = F.col("tokens") ** mixture.exponent
    if chosen:
        listed = F.inline(
            F.from_json(F.lit(json.dumps(entries)), _GIVEN_WEIGHTS_SCHEMA)
        )
        groups = groups.join(
            groups.sparkSession.range(1).select(listed), "group", "left"
        )
        weight = F.when(
            F.col("group.kind").isin(*chosen), F.zeroifnull("given")
        ).otherwise(weight)
    weight = F.when(F.round("tokens") >= 1, weight).otherwise(0.0)
    return checkpoint_to_storage(
        groups.select("group", "tokens", weight.alias("weight")), "group-weights"
    )


def _max_weight_per_token(levels: Sequence[Row], negligible_weight: float) -> float:
    """The highest weight per token, once scarce groups of a negligible weight are passed over."""
    for level in sorted(levels, key=lambda level: -level.need):
        negligible_weight -= level.weight
        if negligible_weight < 0:
            break
    return level.need


def _compute_token_targets(
    groups: DataFrame, mixture: MixtureConfig
) -> tuple[DataFrame, float]:
    """Each group's ``tokens`` and ``target_tokens``, and the mix's size relative to the corpus."""
    groups = _with_group_weights(groups, mixture)
    kind = F.col("group.kind")
    need = F.zeroifnull(F.try_divide("weight", "tokens"))
    # Eight rows for each doubling of the weight per token, however many groups there are.
    levels = groups.groupBy(kind, F.floor(8 * F.log2(need))).agg(
        F.max(need).alias("need"),
        *[F.sum(name).alias(name) for name in ("weight", "tokens")],
    )
    levels, strain, all_weight = levels.collect(), 1.0, F.lit(1.0)
    corpus = sum(level.tokens for level in levels if level.kind == "source")
    for name in sorted({level.kind for level in levels if level.tokens}):
        weighty = [level for level in levels if level.kind == name and level.weight]
        if weighty:
            weight = sum(level.weight for level in weighty)
            strain *= (
                _max_weight_per_token(weighty, mixture.negligible_share * weight)
                * corpus
                / weight
            )
            all_weight = F.when(kind == name, weight).otherwise(all_weight)
        elif getattr(mixture, f"{name}_weights") is not None:
            raise ValueError(f"some {name} with tokens needs a weight")
    total = mixture.total_tokens or corpus * min(mixture.max_rate / max(strain, 1), 1)
    target = (F.col("weight") / all_weight * total).alias("target_tokens")
    return groups.select("group", "tokens", target), total / corpus if corpus else 1.0


def _fit_sampling_rates(
    cells: DataFrame, domains: Sequence[str], targets: DataFrame, mixture: MixtureConfig
) -> tuple[DataFrame, DataFrame]:
    """Minimise the sum of (expected - target)² / size over the groups, with rates kept in bounds.

    Steps are taken in the metric that weighs each rate by its tokens. A document's memberships add
    up to at most 2, which bounds the curvature, so a fixed step of 2/3 always descends. The
    domains' part of the gradient is collected, and the sources' part is joined.
    """
    small = fits_broadcast(targets)
    expected = F.col("expected_tokens")
    size = F.greatest("tokens", F.lit(1.0))
    excess = (expected - F.col("target_tokens")) / size
    is_domain = F.col("group.kind") == "domain"
    on_target = F.zeroifnull(F.max(F.abs(excess))) <= mixture.tolerance
    at_rest = F.max(F.abs(expected - F.col("before")) / size) <= mixture.tolerance / 20
    of_domains = F.collect_list(F.when(is_domain, F.struct("group.name", excess)))

    known = targets.withColumn("before", F.lit(math.inf))
    for step in range(mixture.max_steps + 1):
        drawn = _compute_token_contributions(cells, domains, F.col("rate")).toDF(
            "group", "expected_tokens"
        )
        # A checkpoint would hand on its size estimate, which the join would square at every step.
        groups = checkpoint_to_storage(
            sum_by(stack([known, drawn]), ["group"]), "group-totals"
        )
        done, by_domain = groups.agg(
            on_target | at_rest, F.map_from_entries(of_domains)
        ).first()
        if done or step == mixture.max_steps:
            break
        sources = groups.where(~is_domain).select("group", excess.alias("excess"))
        facing = cells.join(F.broadcast(sources) if small else sources, "group")
        in_order = literal_array([by_domain[name] for name in domains], "double")
        pulls = F.zip_with("shares", in_order, lambda share, over: share * over)
        gradient = F.aggregate(pulls, "excess", lambda total, pull: total + pull)
        moved = F.least(F.col("rate") - gradient * 2 / 3, F.lit(mixture.max_rate))
        cells = materialise(
            facing.withColumn("rate", F.greatest(moved, F.lit(0.0))).drop("excess")
        )
        known = groups.select(*targets.columns, expected.alias("before"))
    return cells, groups.select("group.*", "tokens", "target_tokens", "expected_tokens")


def mix_to_targets(
    docs: DataFrame,
    classifier: DomainClassifier,
    mixture: MixtureConfig = MixtureConfig(),
    seed: int = 0,
) -> MixResult:
    """Fit each document's ``rate``, and round it at random to a whole number of ``copies``.

    ``docs`` needs a ``source``; null is a source like any other. A null text has no tokens and
    does not affect the fit. Repeated rows share one result. Targets that cannot be met within
    ``max_rate`` are approached as closely as least squares allows. If the classifier knows no
    domain, only the sources are mixed.
    """
    domains = classifier.domains
    key = ["group", "cell"]
    cell = F.xxhash64(
        F.transform("posteriors", lambda share: F.round(share, _POSTERIOR_DIGITS))
    )
    scored = checkpoint_to_storage(
        predict_domain_posteriors(docs, classifier), "posteriors"
    )
    scored = scored.select(
        "*", _group_key("source", F.col("source")), cell.alias("cell")
    )
    cells = _cells(scored, len(domains))

    sizes = sum_by(_compute_token_contributions(cells, domains, F.lit(1.0)), ["group"])
    targets, mean_rate = _compute_token_targets(sizes, mixture)
    even = cells.withColumn("rate", F.lit(float(min(mean_rate, mixture.max_rate))))
    cells, groups = _fit_sampling_rates(even, domains, targets, mixture)
    documents = join_text_metadata(
        scored, cells.select(*key, "rate"), key, "inner"
    ).select(
        "row_key",
        "row_key.doc_id",
        "source",
        "n_tokens",
        F.map_from_arrays(_string_array_literal(domains), "posteriors").alias(
            "posteriors"
        ),
        "rate",
        F.floor(F.col("rate") + _deterministic_uniform(seed, "row_key"))
        .cast("int")
        .alias("copies"),
    )
    return MixResult(documents, groups)


def resample(docs: DataFrame, mix: MixResult) -> DataFrame:
    """Every row of ``docs`` as many times as the mix says, which may be not at all."""
    key = F.struct("row_key", "source").alias("key")
    rows = docs.select(row_key(), "source", F.struct("*").alias("row")).select(
        key, "row"
    )
    changed = mix.documents.where(F.col("copies") != 1).select(key, "copies")
    rows = join_text_metadata(rows, changed, ["key"], "left")
    return rows.select(F.inline(F.array_repeat("row", F.coalesce("copies", F.lit(1)))))
