"""Mix sources to target weights with proportionate-fair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

Each source's documents are shuffled by hash and split into blocks. Zero-based block ``j`` of a source with share ``w``
is released at slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Each slot is assigned to the released
block with the earliest deadline. After any number of slots ``t``, every source's block count differs from ``w * t`` by
less than one.

With integer weights the schedule is periodic, and the period is their sum. Only one cycle is computed, in parallel
ranges, and each block's slot is derived from it arithmetically, so scheduling needs no global sort of the documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from heapq import heappop, heappush
from math import gcd, lcm

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from lapwright.llm.columns import unused_column_prefix
from lapwright.llm.deadlines import MAX_SLOT, assign_slots
from lapwright.runtime import shuffle_partitions, materialise_as_parquet

# Weights by source. The None key holds the combined weight of all unlisted sources and rows with a null source.
type Weights = Mapping[str | None, float]

_SCHEDULE_COLUMNS = (
    "target_share",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "selected",
)

# The product of block index and period overflows 64 bits long before a slot number does.
_WIDE_INTEGER_TYPE = "DECIMAL(38, 0)"

# A source's blocks are generated in chunks of this size to spread a skewed source across all tasks.
_RUN = 4096


@dataclass(frozen=True)
class SamplingConfig:
    """Per-source sampling settings: documents per block, maximum number of epochs and shuffle seed."""

    block_size: int = 1
    epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if self.block_size < 1 or self.epochs < 1:
            raise ValueError(
                "a mixture needs at least one document per block and one epoch"
            )


def compute_pfair_cycle(weights: Sequence[int]) -> list[list[int]]:
    """Return each source's slots in one cycle, given positive integer weights. Ties go to the earlier source."""
    period = sum(weights)
    slots: list[list[int]] = [[] for _ in weights]
    release_heap = [(0, source) for source in range(len(weights))]
    deadline_heap = []
    for slot in range(period):
        while release_heap and release_heap[0][0] <= slot:
            _, source = heappop(release_heap)
            heappush(
                deadline_heap,
                (-(-(len(slots[source]) + 1) * period // weights[source]), source),
            )
        _, source = heappop(deadline_heap)
        slots[source].append(slot)
        heappush(release_heap, (len(slots[source]) * period // weights[source], source))
    return slots


def build_tempered_weight_table(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Return a ``weight`` per ``source`` that downweights large sources and never exceeds the source's document count.

    A source ``r`` times the mean size, with ``r`` above 1, is weighted as if it were ``r ** exponent`` times the mean.
    Rows with a null source count as one source. Nothing is collected to the driver, however many sources there are.
    """
    counts = materialise_as_parquet(
        docs.groupBy(col("source").cast("string").alias("source")).count()
    )
    size, mean = col("count"), col("mean")
    # Round before flooring so that floating-point error just below an integer doesn't drop a document.
    tempered = floor(F.round(least(size, mean * (size / mean) ** exponent), 6))
    with_mean = counts.crossJoin(counts.agg(avg(size).alias("mean")))
    return with_mean.select(
        "source", when(size > mean, tempered).otherwise(size).alias("weight")
    )


def compute_tempered_weights(
    docs: DataFrame, exponent: float = 0.5, max_named: int | None = None
) -> dict[str | None, int]:
    """Collect ``build_tempered_weight_table`` into a dictionary for inspection or manual tuning.

    With ``max_named``, only that many of the highest-weighted sources are listed, and None maps to the sum of the rest.
    """
    table = build_tempered_weight_table(docs, exponent)
    named_sources = table.filter("source IS NOT NULL").orderBy(desc("weight"), "source")
    weights = dict(
        named_sources.collect() if max_named is None else named_sources.take(max_named)
    )
    remaining_weight = (table.agg(F.sum("weight")).first()[0] or 0) - sum(
        weights.values()
    )
    return weights | {None: remaining_weight} if remaining_weight else weights


def size_shares_to_weights(
    docs: DataFrame, shares: Weights, size: Column
) -> dict[str | None, float]:
    """Convert target ``shares`` of the total ``size``, such as token count, into document-count weights."""
    means = dict(
        docs.groupBy(_lane(shares))
        .agg(avg(coalesce(size, lit(0)).cast("double")))
        .collect()
    )
    return {
        name: share / means[_lane_name(name)]
        for name, share in shares.items()
        if means.get(_lane_name(name))
    }


def schedule_sources(
    docs: DataFrame,
    weights: Weights | DataFrame,
    config: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Add each document's position in the mixing schedule to ``docs``.

    The columns ``target_share``, ``epoch``, ``block``, ``release``, ``deadline``, ``slot`` and ``selected`` replace any
    of the same names. ``selected`` flags the slots before the first one whose source is exhausted, giving the longest
    mixture that satisfies the weights. Every document has a row for epoch 0, and one for each later epoch that selects
    it. A source's last block may be partial.

    ``weights`` may be a DataFrame of ``source`` and integer ``weight``, which scales to any number of sources. In that
    form, a null source matches only rows with a null source, and multiple rows for the same source are summed.

    Weights of sources without documents are ignored. Documents without a positive weight get nulls and aren't
    selected. Texts and ids may be null, and duplicate rows count as separate documents.
    """
    scheduled, struct_col = _with_schedule(docs, weights, config)
    return scheduled.withColumns(
        {field: col(struct_col)[field] for field in _SCHEDULE_COLUMNS}
    ).drop(struct_col)


def mix_sources(
    docs: DataFrame,
    weights: Weights | DataFrame,
    config: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the rows selected by ``schedule_sources``, unchanged and ordered by slot."""
    scheduled, struct_col = _with_schedule(docs, weights, config)
    return (
        scheduled.filter(col(struct_col)["selected"])
        .orderBy(col(struct_col)["slot"], "doc_id")
        .drop(struct_col)
    )


def _lane(weights: Weights | DataFrame) -> Column:
    """Return a row's lane: the non-null join key used to look up its weight."""
    source = col("source").cast("string")
    if isinstance(weights, DataFrame):
        is_named = source.isNotNull()
    else:
        is_named = source.isin([name for name in weights if name is not None])
    return when(is_named, concat(lit(_lane_name("")), source)).otherwise(
        _lane_name(None)
    )


def _lane_name(source: str | None) -> str:
    return "*" if source is None else f"={source}"


def _with_schedule(
    docs: DataFrame, weights: Weights | DataFrame, config: SamplingConfig
) -> tuple[DataFrame, str]:
    """Add a struct column of schedule fields to ``docs``, and return the DataFrame and that column's name."""
    if isinstance(weights, DataFrame):
        if not weights.filter("weight < 0 OR weight % 1 != 0").isEmpty():
            raise ValueError("weights in a table must be whole and not negative")
    elif any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    prefix = unused_column_prefix(docs)
    lane, shuffle_hash, rank, size, weight, epoch, cycle_block, cycle_slot = (
        prefix + name
        for name in ("lane", "draw", "rank", "size", "weight", "epoch", "place", "slot")
    )
    hashed = _with_shuffle_hash(
        docs.withColumn(lane, _lane(weights)), shuffle_hash, config.seed
    )
    ranked, sizes = _rank_within_lanes(
        hashed.select(lane, shuffle_hash), lane, shuffle_hash, rank
    )

    blocks = f"(size * {config.epochs} + {config.block_size - 1}) DIV {config.block_size} AS blocks"
    lanes = materialise_as_parquet(
        sizes.join(_build_lane_weights(weights, sizes), "lane").selectExpr(
            "lane", "size", "weight", blocks
        )
    )
    cycle, period = _build_cycle(lanes)

    block = f"(({rank} + {epoch} * {size}) DIV {config.block_size})"
    slot = _slot_expr(block, weight, period, cycle_slot)
    fields = expr(
        f"""struct(
        double({weight}) / {period} AS target_share,
        {epoch} AS epoch,
        {block} AS block,
        {", ".join(_slot_window_exprs(block, weight, period))},
        {slot} AS slot,
        coalesce({slot} < {_find_first_exhausted_slot(lanes, cycle, period)}, false) AS selected)"""
    )
    epochs = explode(lit(list(range(config.epochs))))
    schedule = (
        ranked.withColumn(epoch, epochs)
        .join(lanes.drop("blocks").toDF(lane, size, weight), lane, "left")
        .withColumn(cycle_block, expr(f"bigint({block} % {weight})"))
        .join(cycle.toDF(lane, cycle_block, cycle_slot), [lane, cycle_block], "left")
        .select(lane, shuffle_hash, epoch, fields.alias(prefix))
    )
    scheduled = _join_schedule(
        hashed.withColumn(epoch, epochs), schedule, [lane, shuffle_hash, epoch], prefix
    )
    return scheduled.filter(f"{prefix}.epoch = 0 OR {prefix}.selected"), prefix


def _join_schedule(
    docs: DataFrame, schedule: DataFrame, keys: list[str], struct_col: str
) -> DataFrame:
    """Match ``docs`` one-to-one with ``schedule`` on ``keys``, adding ``struct_col`` and dropping the keys.

    Rows with equal keys are numbered on each side and paired in one shuffle; a join would shuffle the texts again.
    """
    is_doc = f"{struct_col}is_doc"
    digest = f"{struct_col}digest"
    row_num = f"{struct_col}copy"
    tagged = docs.withColumns({is_doc: lit(True), digest: xxhash64("text")})
    combined = tagged.unionByName(schedule, allowMissingColumns=True).repartition(*keys)
    side_window = Window.partitionBy(*keys, is_doc).orderBy(
        "doc_id", digest, col(struct_col)["block"]
    )
    ranked = combined.withColumn(row_num, row_number().over(side_window))
    paired = ranked.withColumn(
        struct_col,
        lag(struct_col).over(Window.partitionBy(*keys).orderBy(row_num, is_doc)),
    )
    return paired.filter(is_doc).drop(*keys, is_doc, digest, row_num)


def _slot_window_exprs(block: str, weight: str, period: int) -> tuple[str, str]:
    """Return SQL expressions for a block's release slot and deadline."""
    wide_period = f"CAST({period} AS {_WIDE_INTEGER_TYPE})"
    return (
        f"{block} * {wide_period} DIV {weight} AS release",
        f"(({block} + 1) * {wide_period} + {weight} - 1) DIV {weight} AS deadline",
    )


def _slot_expr(block: str, weight: str, period: int, cycle_slot: str) -> str:
    return f"bigint({block} DIV {weight} * {period} + {cycle_slot})"


def _build_cycle(lanes: DataFrame) -> tuple[DataFrame, int]:
    """Return the ``slot`` for each ``lane`` and ``place`` (block index) in one cycle, and the cycle's period.

    A lane that is exhausted within the cycle is scheduled up to its first missing block, which marks the end of the
    mixture. The cost therefore scales with the number of blocks, however large the weights are.
    """
    lanes = lanes.withColumn("places", expr("bigint(least(weight, blocks + 1))"))
    stats = lanes.selectExpr(
        "sum(weight)",
        "sum(places)",
        "max(blocks + 2)",
        "max((blocks + 1) / double(weight))",
    )
    period, n_cycle_blocks, max_blocks, max_cycles = (
        stat or 1 for stat in stats.first()
    )
    period = int(period)
    if max_blocks * period >= 10**38 or max_cycles * period >= MAX_SLOT:
        raise ValueError("the weights are too far apart for their slots to be numbered")

    n_partitions = min(
        shuffle_partitions(lanes.sparkSession), -(-n_cycle_blocks // _RUN)
    )
    chunks = lanes.selectExpr(
        "*", f"explode(sequence(0L, places - 1, {_RUN}L)) AS run"
    ).repartition(n_partitions, "lane", "run")
    blocks = chunks.selectExpr(
        "lane",
        "weight",
        f"explode(sequence(run, least(run + {_RUN}, places) - 1)) AS place",
    )
    return (
        materialise_as_parquet(
            assign_slots(
                blocks.selectExpr(
                    "lane", "place", *_slot_window_exprs("place", "weight", period)
                ),
                n_partitions,
            )
        ),
        period,
    )


def _find_first_exhausted_slot(lanes: DataFrame, cycle: DataFrame, period: int) -> int:
    missing_blocks = lanes.withColumn("place", expr("bigint(blocks % weight)")).join(
        cycle, ["lane", "place"]
    )
    return (
        missing_blocks.selectExpr(
            f"min({_slot_expr('blocks', 'weight', period, 'slot')})"
        ).first()[0]
        or 0
    )


def _build_lane_weights(weights: Weights | DataFrame, sizes: DataFrame) -> DataFrame:
    """Return an integer ``weight`` for each ``lane`` with a positive weight."""
    if isinstance(weights, DataFrame):
        grouped = weights.filter("weight > 0").groupBy(_lane(weights).alias("lane"))
        return grouped.agg(
            F.sum(col("weight").cast(_WIDE_INTEGER_TYPE)).alias("weight")
        )
    nonempty_lanes = {row.lane for row in sizes.collect()}
    lane_weights = {_lane_name(name): weight for name, weight in weights.items()}
    int_weights = _to_integer_weights(
        {
            name: weight
            for name, weight in lane_weights.items()
            if name in nonempty_lanes
        }
    )
    columns = {
        "lane": pa.array(list(int_weights), pa.string()),
        "weight": pa.array(list(int_weights.values()), pa.decimal128(38)),
    }
    return sizes.sparkSession.createDataFrame(pa.table(columns))


def _to_integer_weights(weights: Mapping[str, float]) -> dict[str, int]:
    """Scale weights to the smallest positive integers in the same ratio. Non-integers use 15 significant digits."""
    exact = {
        name: Fraction(int(w) if w == int(w) else f"{w:.15g}")
        for name, w in weights.items()
        if w
    }
    numerators = [w.numerator for w in exact.values()]
    denominators = [w.denominator for w in exact.values()]
    divisor = Fraction(gcd(*numerators), lcm(*denominators))
    return {name: weight // divisor for name, weight in exact.items()}


def _with_shuffle_hash(docs: DataFrame, shuffle_hash: str, seed: int) -> DataFrame:
    """Add the seeded hash that sets the shuffle order. ``text`` is read only for rows with a null ``doc_id``."""
    with_id = docs.filter("doc_id IS NOT NULL").withColumn(
        shuffle_hash, xxhash64(lit(seed), "doc_id")
    )
    return with_id.union(
        docs.filter("doc_id IS NULL").withColumn(
            shuffle_hash, xxhash64(lit(seed), "text")
        )
    )


def _rank_within_lanes(
    hashed: DataFrame, lane: str, shuffle_hash: str, rank: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``hashed`` with a zero-based rank by hash within each lane, and the ``size`` of each ``lane``.

    Each lane is bucketed by the hash's leading bits and the buckets are ranked in parallel, which spreads a skewed
    source across all tasks.
    """
    prefix = unused_column_prefix(hashed)
    bucket = f"{prefix}bucket"
    offset = f"{prefix}before"
    bucket_bits = (8 * shuffle_partitions(hashed.sparkSession)).bit_length()
    bucketed = hashed.withColumn(bucket, shiftright(shuffle_hash, 64 - bucket_bits))

    counts = materialise_as_parquet(bucketed.groupBy(lane, bucket).count())
    preceding_count = F.sum("count").over(
        Window.partitionBy(lane).orderBy(bucket)
    ) - col("count")
    rank_in_bucket = row_number().over(
        Window.partitionBy(lane, bucket).orderBy(shuffle_hash)
    )
    ranked = bucketed.join(
        counts.select(lane, bucket, preceding_count.alias(offset)), [lane, bucket]
    )
    ranked = ranked.withColumn(rank, col(offset) + rank_in_bucket - 1).drop(
        bucket, offset
    )
    return ranked, counts.groupBy(lane).sum("count").toDF("lane", "size")
