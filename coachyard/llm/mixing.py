"""Mix sources to target weights using pivotal sampling (dependent rounding). Uses only built-in functions.

All documents in a source have the same sampling rate, or expected number of copies. The integer part is taken
deterministically. The fractional part is rounded by randomly transferring probability mass, measured in words,
between pairs of documents until one is rounded to zero or one extra copy (Deville and Tillé, 1998). Each step
preserves both expected values and the source's total. The one undecided document in each group moves up a
reduction tree, so no task holds more than about `fan_in` documents of a source at once, regardless of its size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachyard.llm.columns import document_key, pack_passthrough_columns, word_count
from coachyard.llm.scratch import store, materialize_result
from coachyard.operators.frames import union_all
from coachyard.operators.ranking import with_position

MAX_COPIES = 3
FAN_IN = 64

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, the source's `target` and `copies` for each input row.

    Sizes are word counts. `weights` maps sources to weights, and unlisted sources get zero. A sequence is assigned
    round-robin to the sources sorted by name, nulls last. A `share` of the total word count is allocated by weight.
    Each target is capped at `max_copies` times the source's size, and the excess is redistributed to the others.

    A source deviates from its target by at most half its largest document, because the last undecided document is
    rounded to the nearest count. The result depends on `seed` and the rows, not on their order or partitioning.
    Null is treated as a separate source. Texts without words get no copies. Rows with the same id, source and text
    are rounded together as one larger document. Other columns are ignored.
    """
    plan = _build_plan(docs, weights, share, max_copies, seed, fan_in)
    return plan.select(
        "unit.doc.doc_id",
        "unit.origin.source",
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Replicate rows according to `plan_mix`, adding or replacing a 1-based `copy` column."""
    plan = _build_plan(docs, weights, share, max_copies, seed, fan_in)
    copy_counts = store(plan.filter("copies > 0").select("unit", "copies").distinct())
    sampled = docs.select(
        pack_passthrough_columns(docs, ["copy"]), _sampling_key().alias("unit")
    ).join(copy_counts, "unit")
    return sampled.select(
        "row.*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )


def _sampling_key() -> Column:
    """Build the key of a sampling unit. The source is wrapped in a struct to make joins null-safe."""
    return F.struct(document_key().alias("doc"), F.struct("source").alias("origin"))


def _build_plan(
    docs: DataFrame,
    weights: Weights,
    share: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or share < 0
        or max_copies < 1
        or fan_in < 2
    ):
        raise ValueError(
            "Give some weights, none negative, a share from 0, max_copies from 1 and fan_in from 2"
        )
    doc_sizes = store(
        docs.select(_sampling_key().alias("unit"), word_count("text").alias("size"))
    )
    doc_sizes = doc_sizes.withColumn("origin", F.col("unit.origin"))
    sources = store(
        doc_sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
        )
    )
    sources = _with_targets(store(_with_weights(sources, weights)), share, max_copies)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    doc_rates = doc_sizes.join(sources.withColumn("rate", rate), "origin")

    max_source_rows = sources.agg(F.max("source_rows")).first()[0] or 0
    rounded_up = materialize_result(
        docs.sparkSession,
        lambda: _round_fractions(doc_rates, max_source_rows, seed, fan_in),
    )
    copies = F.when(
        F.col("size") > 0, F.floor("rate") + F.coalesce("extra", F.lit(0))
    ).otherwise(0)
    return doc_rates.join(
        rounded_up.withColumn("extra", F.lit(1)), "unit", "left"
    ).withColumn("copies", copies.cast("int"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        lookup = F.map_from_arrays(
            F.lit(list(named_weights)).cast("array<string>"),
            F.lit(list(named_weights.values())),
        )
        weight = F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
            F.try_element_at(lookup, source)
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    ranked = with_position(sources, [], [source.asc_nulls_last()])
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_index]
    ).drop("position")


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate `target` word counts by weight, iteratively redistributing the excess from capped sources."""
    cap = (F.col("source_size") * max_copies).cast("double")
    allocation, prev_num_capped = F.lit(0.0), -1
    while True:
        is_capped = allocation >= cap
        num_capped, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(share)
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))).cast(
                "double"
            ),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(allocation, cap))
        allocation = F.col("weight") * remaining_words / uncapped_weight
        prev_num_capped = num_capped


def _round_fractions(
    doc_rates: DataFrame, max_source_rows: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the sampling units whose fractional rate is rounded up to one extra copy."""
    doc_rates = doc_rates.withColumn(
        "fraction", F.col("rate") - F.floor("rate")
    ).filter("size > 0 AND fraction > 0")
    units = doc_rates.groupBy("origin", "unit", "fraction", "source_rows").agg(
        F.sum("size").cast("double").alias("size")
    )
    sort_key = F.xxhash64("unit", F.lit(seed))
    candidates = units.select(
        "origin",
        F.pmod(sort_key, F.ceil(F.col("source_rows") / fan_in)).alias("node"),
        F.struct(
            sort_key.alias("order"), "unit", "size", F.expr("fraction * size AS mass")
        ).alias("entrant"),
    )
    selected_dfs, level = [], 0
    while not level or fan_in**level < max_source_rows:
        groups = candidates.groupBy("origin", "node").agg(
            F.sort_array(F.collect_list("entrant")).alias("entrants")
        )
        sampled = store(
            groups.select(
                "origin",
                "node",
                _sample_pairwise(F.col("entrants"), level).alias("outcome"),
            )
        )
        selected_dfs.append(sampled.select(F.explode("outcome.chosen").alias("unit")))
        parent = F.expr(f"node DIV {fan_in}").alias("node")
        candidates = sampled.select(
            "origin", parent, F.col("outcome.open").alias("entrant")
        )
        level += 1
    return union_all(
        [
            *selected_dfs,
            candidates.filter("2 * entrant.mass >= entrant.size").select(
                "entrant.unit"
            ),
        ]
    )


def _sample_pairwise(candidates: Column, level: int) -> Column:
    """Run sequential pivotal sampling on a group. Return the `chosen` units and the undecided (`open`) candidate."""

    def round_pair(acc: Column, candidate: Column) -> Column:
        pivot = acc["open"]
        total_mass = pivot["mass"] + candidate["mass"]
        gain = F.least(pivot["size"] - pivot["mass"], candidate["mass"])
        loss = F.least(candidate["size"] - candidate["mass"], pivot["mass"])
        draw = F.shiftrightunsigned(
            F.xxhash64(candidate["order"], F.lit(level)), 11
        ) / float(2**53)

        def transfer_mass(receiver: Column, donor: Column) -> Column:
            receiver_selected = build_state(
                F.array_append(acc["chosen"], receiver["unit"]),
                donor.withField("mass", total_mass - receiver["size"]),
            )
            donor_rejected = build_state(
                acc["chosen"], receiver.withField("mass", total_mass)
            )
            return F.when(total_mass >= receiver["size"], receiver_selected).otherwise(
                donor_rejected
            )

        # The pivot gains mass with probability loss / (gain + loss), which preserves its expected mass.
        return F.when(
            draw * (gain + loss) < loss, transfer_mass(pivot, candidate)
        ).otherwise(transfer_mass(candidate, pivot))

    def build_state(selected: Column, undecided: Column) -> Column:
        return F.struct(selected.alias("chosen"), undecided.alias("open"))

    initial_state = build_state(F.slice(candidates["unit"], 1, 0), candidates[0])
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, round_pair
    )
