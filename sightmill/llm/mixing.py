"""Mix data sources to target weights using entropy balancing.

Among the document sampling rates that meet each source's target word count, those closest to 1 in
relative entropy are ``min(max_copies, exp(tilt * size))``, with one tilt per source. The tilts
minimise the convex dual, whose gradient and diagonal Hessian are aggregated in Spark at each
Newton step. The rates are then rounded to integer copy counts that keep each source on target.

Document text is never shuffled: the copy count is derived from the document's id, its size and a
few per-source parameters.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_min,
    array_repeat,
    broadcast,
    col,
    collect_list,
    count,
    exp,
    floor,
    inline,
    least,
    lit,
    reverse,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from sightmill.common.ordering import top_n_per_group
from sightmill.common.sizing import collect_bounded, create_small_df
from sightmill.functions.columns import DEFAULT_SEED, hash_uniform
from sightmill.llm.batches import expand_struct, make_struct, temp_column_name
from sightmill.llm.tables import store
from sightmill.llm.words import sanitize_text, split_words

MAX_SOURCES = 20_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-6
_PRIORITY_BITS = 50
_BITS_PER_PASS = 10
# Number of candidates near the budget boundary that are evaluated individually to meet the target.
_MAX_BOUNDARY_CANDIDATES = 256


@dataclass
class _SourcePlan:
    """Sampling parameters for a single source."""

    source: Source
    source_size: int
    target: float
    tilt: float = 0.0
    # Word budget left for rounding up. Priorities below ``cutoff`` or in ``winners`` round up.
    spare: float = 0.0
    cutoff: int = 0
    winners: list[int] = field(default_factory=list)
    # Exclusive upper bound on priority that leaves enough candidates to select ``winners`` from.
    horizon: int = 2**_PRIORITY_BITS


_PLAN_SCHEMA = (
    "source string, source_size bigint, target double, tilt double, spare double, cutoff bigint,"
    " winners array<bigint>, horizon bigint"
)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 2,
    seed: int = DEFAULT_SEED,
    keep_columns: bool = True,
) -> DataFrame:
    """Compute each document's copy count for a mix of ``budget_share`` times the total word count.

    ``weights`` maps each ``source`` to its weight, or is a callable that builds the mapping from
    the sources sorted by code point, nulls last. Sources without a weight get no budget. Having
    more than ``MAX_SOURCES`` sources raises an error.

    Adds or replaces ``size`` (words), ``source_size``, ``target`` (see :func:`allocate_budget`),
    ``rate`` and ``copies`` (the rate rounded down or up). The result is deterministic for the same
    rows and seed. If ``keep_columns`` is false, ``doc_id`` and ``source`` are the only input
    columns retained, which avoids a second scan of the text.

    A null source is treated as a regular source. Documents with no words have size 0 and no
    copies. Rows are not deduplicated; those with the same source, size and ``doc_id`` (including
    null) are rounded the same way. Empty input produces an empty result.
    """
    size = F.size(split_words(sanitize_text())).cast("bigint")
    sized_docs = expand_struct(docs, make_struct(size=size))
    sizes = store(sized_docs.select("doc_id", col("source").cast("string"), "size"))
    histogram = store(sizes.groupBy("source", "size").agg(F.sum("size").alias("words")))

    totals = dict(
        collect_bounded(
            histogram.groupBy("source").sum("words"), MAX_SOURCES, "sources"
        )
    )
    sources = sorted(totals, key=lambda source: (source is None, source))
    weights = weights(sources) if callable(weights) else weights
    limits = {source: max_copies * totals[source] for source in sources}
    targets = allocate_budget(budget_share * sum(totals.values()), weights, limits)
    plans = {
        source: _SourcePlan(source, totals[source], targets[source])
        for source in sources
    }

    _solve_tilts(histogram, plans, max_copies)
    priorities = _assign_priorities(sizes, plans, max_copies, seed)
    _find_cutoffs(priorities, plans)
    _select_boundary_candidates(priorities, plans)

    col_name = temp_column_name()
    plan = col(col_name)
    rate = _sampling_rate(plan, max_copies)
    priority = _pareto_priority(rate, seed)
    rounds_up = (priority < plan["cutoff"]) | array_contains(plan["winners"], priority)
    copies = (floor(rate) + when(rounds_up, 1).otherwise(0)).cast("int")
    source_columns = {"source_size": plan["source_size"], "target": plan["target"]}
    with_plans = _join_plans(sized_docs if keep_columns else sizes, plans, col_name)
    return with_plans.withColumns(
        {**source_columns, "rate": rate, "copies": copies}
    ).drop(col_name)


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Repeat each row by its copy count from :func:`plan_mix`, preserving the input columns."""
    packed = docs.select("doc_id", "source", "text", struct("*").alias("row"))
    return plan_mix(packed, weights, **options).select(
        inline(array_repeat("row", "copies"))
    )


def allocate_budget(
    budget: float, weights: Mapping[Source, float], limits: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate ``budget`` by weight, redistributing any excess over a source's limit."""
    if budget < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("the budget and the weights must not be negative")
    targets = dict.fromkeys(limits, 0.0)
    weighted_sources = [source for source in limits if weights.get(source, 0) > 0]
    remaining_weight = math.fsum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: limits[source] / weights[source]
    ):
        share = budget * weights[source] / max(remaining_weight, weights[source])
        targets[source] = float(min(limits[source], share))
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def _solve_tilts(
    histogram: DataFrame, plans: Mapping[Source, _SourcePlan], max_copies: int
) -> None:
    """Solve the dual with Newton's method, falling back to bisection for out-of-bracket steps."""
    brackets = {}
    for source, plan in plans.items():
        if plan.target <= 0:
            plan.tilt = -math.inf
        elif plan.target >= max_copies * plan.source_size:
            plan.tilt = math.inf
        else:
            # Sizes are at least 1, so the tilt lies between 0 and the log of the mean rate.
            brackets[source] = sorted([0.0, math.log(plan.target / plan.source_size)])
    rate = _sampling_rate(col("plan"), max_copies)
    expected_words = col("words") * rate
    curvature = when(rate < max_copies, expected_words * col("size")).otherwise(0.0)
    # Decimal sums are order-independent, so the tilts are exactly reproducible across runs.
    sums = [
        F.sum(term.cast("decimal(38,9)")).cast("double")
        for term in (expected_words, curvature)
    ]
    for _ in range(_MAX_NEWTON_STEPS):
        if not brackets:
            return
        unconverged = _join_plans(
            histogram, {source: plans[source] for source in brackets}
        )
        for source, n_words, hessian in (
            unconverged.groupBy("source").agg(*sums).collect()
        ):
            plan = plans[source]
            gradient = n_words - plans[source].target
            if abs(gradient) <= _TOLERANCE * max(plan.target, 1):
                del brackets[source]
                continue
            brackets[source][gradient > 0] = plan.tilt
            low, high = brackets[source]
            newton_tilt = plan.tilt - gradient / hessian if hessian else math.inf
            plan.tilt = newton_tilt if low < newton_tilt < high else (low + high) / 2
    raise ArithmeticError(f"the rates of {len(brackets)} sources did not converge")


def _assign_priorities(
    sizes: DataFrame, plans: Mapping[Source, _SourcePlan], max_copies: int, seed: int
) -> DataFrame:
    """Return the ``words`` that rounding up would add per source and priority (``ticket``).

    Also sets each plan's ``spare`` to the budget remaining after all rates are rounded down.
    """
    with_plans = _join_plans(sizes, plans)
    rate = _sampling_rate(col("plan"), max_copies)
    floor_totals = with_plans.groupBy("source").agg(F.sum(floor(rate) * col("size")))
    for source, n_words in floor_totals.collect():
        plans[source].spare = plans[source].target - n_words
    candidates = with_plans.withColumn("ticket", _pareto_priority(rate, seed)).filter(
        col("ticket").isNotNull()
    )
    return store(
        candidates.groupBy("source", "ticket").agg(F.sum("size").alias("words"))
    )


def _find_cutoffs(priorities: DataFrame, plans: Mapping[Source, _SourcePlan]) -> None:
    """Refine histograms to set each cutoff slightly below the first over-budget priority."""
    pending = dict(plans)
    for shift in range(_PRIORITY_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        if not pending:
            return
        bounds = _find_overflow_buckets(_join_plans(priorities, pending), shift)
        bounds_by_source = {row.source: row for row in bounds.collect()}
        for source, plan in list(pending.items()):
            if source not in bounds_by_source:
                pending.pop(source).cutoff = 2**_PRIORITY_BITS
                continue
            _, start, window_start, window_end = bounds_by_source[source]
            if window_end is not None:
                plan.horizon = plan.cutoff + (window_end << shift)
            if start.n_tickets <= _MAX_BOUNDARY_CANDIDATES // 2:
                start = window_start
                del pending[source]
            plan.cutoff += start.bucket << shift
            plan.spare -= start.words_before


def _find_overflow_buckets(with_plans: DataFrame, shift: int) -> DataFrame:
    """Return each source's first over-budget bucket and the candidate window around it.

    The over-budget bucket and window start are summary structs; the window end is a bucket index.
    """
    bucket = shiftright(col("ticket") - col("plan.cutoff"), shift)
    by_source = Window.partitionBy("source")
    preceding = by_source.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    exceeds_budget = col("words_before") + col("words") > col("spare")
    rank = col("place")
    summary = struct("bucket", "words_before", "n_tickets")
    return (
        with_plans.filter(bucket.between(0, 2**_BITS_PER_PASS - 1))
        .groupBy("source", "plan.spare", bucket.alias("bucket"))
        .agg(F.sum("words").alias("words"), count("*").alias("n_tickets"))
        .withColumn("words_before", zeroifnull(F.sum("words").over(preceding)))
        .withColumn("place", zeroifnull(F.sum("n_tickets").over(preceding)))
        .withColumn("place", rank - F.min(when(exceeds_budget, rank)).over(by_source))
        .filter(rank.isNotNull())
        .groupBy("source")
        .agg(
            F.min(when(rank >= 0, summary)),
            F.min(when(rank >= -_MAX_BOUNDARY_CANDIDATES // 4, summary)),
            F.min(when(rank >= _MAX_BOUNDARY_CANDIDATES, col("bucket"))),
        )
    )


def _select_boundary_candidates(
    priorities: DataFrame, plans: Mapping[Source, _SourcePlan]
) -> None:
    """Greedily select candidates that fit the remaining budget, starting at the cutoff.

    If it brings the total closer to the target, also add the smallest rejected candidate and
    evict selected ones in reverse order to offset it.
    """
    candidates = _join_plans(priorities, plans).filter(
        "ticket >= plan.cutoff AND ticket < plan.horizon"
    )
    queues = (
        top_n_per_group(candidates, ["source"], ["ticket"], _MAX_BOUNDARY_CANDIDATES)
        .groupBy("source", "plan.spare")
        .agg(sort_array(collect_list(struct("ticket", "words"))).alias("queue"))
    )
    selected = _greedy_fill(col("queue"), col("spare"))
    rejected = array_except("queue", selected["entries"])
    smallest = array_min(transform(rejected, lambda x: array(x["words"], x["ticket"])))
    evicted = _greedy_fill(reverse(selected["entries"]), smallest[0] - selected["room"])
    retained = array_except(selected["entries"], evicted["entries"])
    swapped = when(
        evicted["room"] < selected["room"],
        array_append(retained["ticket"], smallest[1]),
    )
    selections = queues.select(
        "source", swapped.otherwise(selected["entries"]["ticket"])
    )
    for source, selected_priorities in selections.collect():
        plans[source].winners = selected_priorities


def _greedy_fill(queue: Column, room: Column) -> Column:
    """Fill a budget in queue order; return the selected ``entries`` and unused budget ``room``."""

    def add_if_fits(acc: Column, entry: Column) -> Column:
        entries = array_append(acc["entries"], entry)
        updated = make_struct(room=acc["room"] - entry["words"], entries=entries)
        return when(entry["words"] <= acc["room"], updated).otherwise(acc)

    empty_entries = array().cast("array<struct<ticket:bigint,words:bigint>>")
    return aggregate(queue, make_struct(room=room, entries=empty_entries), add_if_fits)


def _sampling_rate(plan: Column, max_copies: int) -> Column:
    capped_rate = least(exp(plan["tilt"] * col("size")), lit(float(max_copies)))
    return when(col("size") > 0, capped_rate).otherwise(0.0)


def _pareto_priority(rate: Column, seed: int) -> Column:
    """Return a document's priority for rounding up, or null if its rate is an integer.

    Uses Pareto sampling: selecting the lowest values includes each document with a probability
    close to the fractional part of its rate.
    """
    fraction = rate - floor(rate)
    uniform = hash_uniform(seed, "doc_id", "size")
    odds_against = uniform * (1 - fraction)
    odds_for = (1 - uniform) * fraction
    priority = floor(
        try_divide(odds_against, odds_against + odds_for) * (2**_PRIORITY_BITS - 1)
    )
    return when(fraction > 0, priority)


def _join_plans(
    df: DataFrame, plans: Mapping[Source, _SourcePlan], col_name: str = "plan"
) -> DataFrame:
    """Broadcast join each source's plan as a struct column, dropping rows without a plan."""
    plans_df = create_small_df(
        df.sparkSession, map(astuple, plans.values()), _PLAN_SCHEMA
    )
    join_condition = col("source").cast("string").eqNullSafe(col(col_name)["source"])
    return df.join(
        broadcast(plans_df.select(struct("*").alias(col_name))), join_condition
    )
