"""Match each line to the most frequent similar line in its leaf, without an all-pairs comparison.

A *shape* is a distinct line represented by its token `hashes`. Shapes are ranked by frequency `n`, then by hash. They
are grouped into candidate *cells*, initially the leaves, such that a shape always shares a cell with any head better
than its current one. Two steps alternate until no active cell remains, and neither loses a match:

- Probing: a few *probes* per cell are compared with all its shapes, then removed. This resolves large groups of
  similar lines in one pass.
- Splitting: large cells are partitioned by rare tokens (prefix filtering; Bayardo, Ma and Srikant, 2007). Two shapes
  that differ in at most d positions share one of their d + 1 rarest tokens. This separates dissimilar lines.

Cost is quadratic in cell size only if the lines are dissimilar and have no rare tokens. Probes are first compared using
*sketches* of four bits per token, and only the remaining candidate pairs are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    asc_nulls_first,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from touchline.operators.joins import broadcast_if_small, join_lookup, union_all
from touchline.operators.ordering import top_n_per_group
from touchline.sources.scratch import materialize, materialize_compact, stored_meanwhile

# Each iteration uses more probes of both kinds, up to the largest top-N limit that Spark applies before a shuffle.
# The number of iterations is not capped.
INITIAL_PROBES = 2
PROBE_GROWTH_FACTOR = 32
MAX_PROBES = 1000

# Leaves with at most this many shapes have their bands counted in a single task.
MAX_SHAPES_IN_ONE_TASK = 1000

_HASHES_PER_TASK = 5_000_000
# Split a cell only if that reduces its comparisons to below this fraction.
_SPLIT_COST_RATIO_THRESHOLD = 0.5
# Approximate size of a broadcast table row, measured in hashes.
_HASHES_PER_ROW = 8
# Number of shapes that share one copy of their cell's probes, chosen so the copies never exceed the size of the cell.
_SHAPES_PER_BATCH = 2 * MAX_PROBES
_DIGITS_PER_WORD = 16
_NIBBLE_LOW_BIT_MASK = 0x1111_1111_1111_1111


def _max_differences(similarity: float) -> Column:
    """Return the maximum number of token `hashes` in which a line may differ from its head."""
    return size("hashes") - ceil(similarity * size("hashes")).cast("int")


def _sketch() -> Column:
    """Pack the low nibble of each token hash into an array of 64-bit words."""

    def append_nibble(acc: Column, token_hash: Column) -> Column:
        return shiftleft(acc, 4).bitwiseOR(token_hash.bitwiseAND(0xF))

    def pack_word(start: Column) -> Column:
        return aggregate(
            F.slice("hashes", start, _DIGITS_PER_WORD),
            lit(0).cast("bigint"),
            append_nibble,
        )

    return transform(sequence(lit(1), size("hashes"), lit(_DIGITS_PER_WORD)), pack_word)


def _min_differences(sketch: Column, other_sketch: Column) -> Column:
    """Return a lower bound on the Hamming distance between two shapes, since equal tokens have equal nibbles."""

    def count_mismatches(word: Column, other_word: Column) -> Column:
        bits = word.bitwiseXOR(other_word)
        for shift in (2, 1):
            bits = bits.bitwiseOR(shiftright(bits, shift))
        return bit_count(bits.bitwiseAND(_NIBBLE_LOW_BIT_MASK))

    return aggregate(
        zip_with(sketch, other_sketch, count_mismatches), lit(0), lambda acc, n: acc + n
    )


def select_shapes(shapes: DataFrame, shape_keys: DataFrame) -> DataFrame:
    """Materialize one deduplicated row of `shapes` for each `shape` in `shape_keys`."""
    with stored_meanwhile(shape_keys.select("shape").distinct()) as keys:
        matched = shapes.join(broadcast_if_small(keys), "shape", "left_semi").select(
            "leaf", "shape", "n", "hashes"
        )
        with stored_meanwhile(matched) as staged, stored_meanwhile(
            staged.distinct()
        ) as deduplicated:
            return materialize(deduplicated)


def _filter_by_shared_band(shapes: DataFrame, similarity: float) -> DataFrame:
    """Keep shapes that share a token band with another shape. This prefilter is cheaper than counting tokens.

    Tokens are assigned round-robin to one more band than the allowed number of differences, so a shape with no shared
    band cannot match. One row per band would be larger than the text, so bands are shuffled by leaf as arrays. Only
    large leaves are partitioned by band.
    """

    def hash_band(band: Column) -> Column:
        positions = sequence(band, size("hashes") - 1, "n_bands")
        return F.hash(
            band, transform(positions, lambda position: get("hashes", position))
        )

    def compute_bands(join_type: str) -> DataFrame:
        df = shapes.join(large_leaves, "leaf", join_type).withColumn(
            "n_bands", _max_differences(similarity) + 1
        )
        return df.select(
            "leaf",
            "shape",
            transform(sequence(lit(0), col("n_bands") - 1), hash_band).alias("bands"),
        )

    def explode_bands(df: DataFrame) -> DataFrame:
        return df.select("leaf", "shape", explode_outer("bands").alias("band"))

    sizes = shapes.groupBy("leaf").agg(
        count("*").alias("n_shapes"), F.sum(size("hashes")).alias("n_hashes")
    )
    with stored_meanwhile(sizes) as leaves:
        large_leaves = broadcast_if_small(
            leaves.filter(col("n_shapes") > MAX_SHAPES_IN_ONE_TASK).select("leaf")
        )
        n_partitions = (
            leaves.agg(F.sum("n_hashes")).first()[0] or 0
        ) // _HASHES_PER_TASK
        n_partitions = max(
            n_partitions, shapes.sparkSession.sparkContext.defaultParallelism
        )
        small_leaf_bands = explode_bands(
            compute_bands("left_anti").repartition(n_partitions, "leaf")
        )
        small_leaf_bands = small_leaf_bands.withColumn(
            "count", count("*").over(Window.partitionBy("band", "leaf"))
        )
        large_leaf_bands = explode_bands(compute_bands("left_semi"))
        with stored_meanwhile(
            large_leaf_bands.groupBy("band", "leaf").count().filter("count > 1")
        ) as shared:
            counts = union_all(
                [
                    small_leaf_bands,
                    large_leaf_bands.join(broadcast_if_small(shared), ["band", "leaf"]),
                ]
            )
            return select_shapes(shapes, counts.filter("count > 1"))


def compare(pairs: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add the shape's `hashes` and mismatched positions (`differences`) to materialized (`shape`, `head`) pairs."""
    hashes = shapes.select("shape", "hashes")
    heads = hashes.toDF("head", "head_hashes").join(
        broadcast_if_small(pairs.select("head").distinct()), "head"
    )
    with_hashes = hashes.join(broadcast_if_small(pairs), "shape")
    joined = join_lookup(
        with_hashes,
        heads,
        ["head"],
        "shape",
        list_column="head_hashes",
        elements_per_row=_HASHES_PER_ROW,
    )
    positions = sequence(lit(0), size("hashes") - 1)
    return joined.withColumn(
        "differences",
        F.filter(positions, lambda i: get("hashes", i) != get("head_hashes", i)),
    )


def _filter_active_cells(pending: DataFrame) -> DataFrame:
    """Keep rows of cells where a shape could still improve its `best` head, adding the cell's `size` and `top` rank."""
    pending = pending.select("cell", "shape", "rank", "best", "sketch", "may_differ")
    cell_stats = pending.groupBy("cell").agg(
        count("*").alias("size"),
        F.max("rank").alias("top"),
        F.min("best").alias("least"),
    )
    with_stats = join_lookup(
        pending,
        cell_stats.filter("top > least").drop("least"),
        ["cell"],
        spread_by="shape",
    )
    return materialize_compact(with_stats.dropna(subset="size"))


def _generate_probe_pairs(
    pending: DataFrame, n_probes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate (`shape`, `head`) pairs involving a probe, and the remaining non-probe rows.

    Probes are a cell's top-ranked shapes, which may resolve many others, and the shapes with the lowest-ranked heads,
    which keep the cell active.
    """

    def is_candidate(probe: Column) -> Column:
        can_improve = (probe.rank > col("best")) | (col("rank") > probe.best)
        return can_improve & (
            _min_differences(col("sketch"), probe.sketch) <= col("may_differ")
        )

    orderings = [desc("rank")], ["best", "shape"]
    probe_rows = union_all(
        top_n_per_group(pending, ["cell"], ordering, n_probes, "turn")
        for ordering in orderings
    )
    probes = probe_rows.groupBy("cell").agg(
        collect_set(struct("rank", "best", "sketch")).alias("probes")
    )
    salted = pending.withColumn(
        "lot", pmod("shape", ceil(col("size") / _SHAPES_PER_BATCH))
    )
    with_probes = join_lookup(
        salted, probes, ["cell"], spread_by="lot", list_column="probes"
    )
    candidates = F.filter("probes", is_candidate)
    pairs = with_probes.select("rank", explode(candidates.rank).alias("other")).select(
        least("rank", "other").shape.alias("shape"),
        greatest("rank", "other").alias("leader"),
    )
    non_probes = with_probes.filter(
        ~array_contains("probes.rank.shape", col("shape"))
    ).drop("probes", "lot")
    return pairs.distinct().withColumn("head", col("leader.shape")), non_probes


def _explode_rare_tokens(
    large_cells: DataFrame, shapes: DataFrame, similarity: float
) -> DataFrame:
    """Assign each shape to one subcell (`part`) for each of its rarest tokens that another shape also has."""
    subcell_keys = transform(
        "hashes", lambda token, position: xxhash64("cell", position, token)
    )
    tokens = large_cells.join(shapes, "shape").select(
        "cell",
        "shape",
        _max_differences(similarity).alias("may_differ"),
        explode(subcell_keys).alias("part"),
    )
    with_counts = join_lookup(
        tokens,
        tokens.groupBy("part").count().filter("count > 1"),
        ["part"],
        spread_by="shape",
    )
    rarity_rank = row_number().over(
        Window.partitionBy("cell", "shape").orderBy(asc_nulls_first("count"), "part")
    )
    rarest = with_counts.withColumn("rarity", rarity_rank).filter(
        "rarity <= may_differ + 1 and count is not null"
    )
    return large_cells.join(rarest.select("cell", "shape", "part"), ["cell", "shape"])


def _split_large_cells(
    pending: DataFrame, shapes: DataFrame, similarity: float, crowd: int
) -> DataFrame:
    """Split cells with more than `crowd` shapes into subcells when that saves enough comparisons."""
    large_cells = pending.filter(col("size") > crowd)
    if large_cells.isEmpty():
        return pending
    subcells = materialize_compact(
        _explode_rare_tokens(large_cells, shapes, similarity)
    )
    comparisons = count_if(col("best") < col("top")) * (count("*") - 1.0)
    budget = large_cells.groupBy("cell").agg(
        (_SPLIT_COST_RATIO_THRESHOLD * comparisons).alias("spared")
    )
    split_cost = subcells.groupBy("cell", "part").agg((-comparisons).alias("spared"))
    to_split = (
        union_all([budget, split_cost])
        .groupBy("cell")
        .agg(F.sum("spared").alias("spared"))
        .filter("spared > 0")
    )
    combined = join_lookup(
        union_all([pending, subcells]), to_split, ["cell"], spread_by="shape"
    )
    selected = combined.filter(col("spared").isNull() == col("part").isNull())
    return _filter_active_cells(selected.withColumn("cell", coalesce("part", "cell")))


def find_heads(shapes: DataFrame, similarity: float) -> DataFrame:
    """For each `shape` with higher-ranked matches, return the top-ranked match as its `head`.

    Two shapes in a leaf match if at least a `similarity` fraction of their tokens are equal. `shapes` must be
    materialized and have columns `leaf`, `shape`, `hashes` and `n`. All shapes in a leaf must have the same token
    count. Duplicate rows are allowed.
    """
    shapes = _filter_by_shared_band(shapes, similarity)
    with_sketches = shapes.withColumns(
        {"sketch": _sketch(), "may_differ": _max_differences(similarity)}
    )
    rank_exprs = "struct(n, shape) as rank", "struct(n, shape) as best"
    ranked = with_sketches.selectExpr(
        "leaf as cell", "shape", *rank_exprs, "sketch", "may_differ"
    )
    pending = _filter_active_cells(ranked)
    n_probes = INITIAL_PROBES
    matches = [ranked.selectExpr("shape", "rank as leader").limit(0)]
    while not pending.isEmpty():
        pairs, non_probes = _generate_probe_pairs(pending, n_probes)
        compared = compare(materialize_compact(pairs), shapes)
        similar = compared.filter(size("differences") <= _max_differences(similarity))
        matches.append(
            materialize_compact(
                similar.groupBy("shape").agg(F.max("leader").alias("leader"))
            )
        )
        non_probes = non_probes.join(broadcast_if_small(matches[-1]), "shape", "left")
        n_probes = min(n_probes * PROBE_GROWTH_FACTOR, MAX_PROBES)
        pending = _filter_active_cells(
            non_probes.withColumn("best", greatest("best", "leader"))
        )
        pending = _split_large_cells(pending, shapes, similarity, crowd=n_probes)
    return union_all(matches).groupBy("shape").agg(F.max("leader").shape.alias("head"))
