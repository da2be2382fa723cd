"""Shards of nearly equal size, cut by a histogram sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from abunda.session import store

DIGIT_BITS = 10
DIGITS_PER_HASH = 6
CELL_BYTES = 64 << 20


def _digit(level: int) -> Column:
    """The level-th group of bits of the sort key (text hash, then id hash)."""
    source, place = ("text_key", level) if level < DIGITS_PER_HASH else ("id_key", level - DIGITS_PER_HASH)
    shift = DIGIT_BITS * (DIGITS_PER_HASH - 1 - place)
    return F.shiftright(source, shift).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int")


def _digits(levels: int) -> Column:
    return F.array(*[_digit(level) for level in range(levels)])


def find_splitters(keys: DataFrame, n_shards: int, tolerance: float) -> list[list[int]]:
    """Boundaries of the sort key that cut ``keys`` into shards of equal bytes.

    Every round counts the exact bytes of all rows below each candidate
    boundary.  The candidates of the next round divide only the ranges where a
    boundary still misses its target by more than ``tolerance`` of a shard.
    A boundary is a list of digits; rows whose digits are at or above it lie
    in a later shard.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    targets = [total * i / n_shards for i in range(1, n_shards)]
    allowed = tolerance * total / n_shards
    found: dict[int, list[int]] = {}
    open_ranges = {(): (0, list(range(len(targets))))}
    for level in range(2 * DIGITS_PER_HASH):
        if not open_ranges or not total:
            break
        rows = keys
        if level:
            prefixes = keys.sparkSession.createDataFrame([(list(p),) for p in open_ranges], "prefix array<int>")
            rows = keys.withColumn("prefix", _digits(level)).join(F.broadcast(prefixes), "prefix", "left_semi")
        counted = rows.groupBy(_digits(level + 1).alias("cell")).agg(F.sum("size").alias("bytes")).collect()
        cells: dict[tuple, list[tuple[int, int]]] = {}
        for row in counted:
            cells.setdefault(tuple(row.cell[:-1]), []).append((row.cell[-1], row.bytes))
        narrowed: dict[tuple, tuple[int, list[int]]] = {}
        for prefix, (below, waiting) in open_ranges.items():
            inside = sorted(cells[prefix])
            for target in waiting:
                start = below
                for digit, size in inside:
                    if start + size >= targets[target]:
                        break
                    start += size
                low, high = targets[target] - start, start + size - targets[target]
                found[target] = [*prefix, digit] if low <= high else [*prefix, digit + 1]
                if min(low, high) > allowed:
                    narrowed.setdefault((*prefix, digit), (start, []))[1].append(target)
        open_ranges = narrowed
    return [found[i] for i in sorted(found)]


def shard_documents(docs: DataFrame, n_shards: int = 24, tolerance: float = 0.01,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal ``docs`` into ``n_shards`` shards of nearly equal bytes.

    The result has the columns of ``docs`` and ``size`` (UTF-8 bytes of the
    text plus 8), ``text_crc32``, ``shard`` (from 0) and ``slot`` (gapless
    from 0 in each shard); columns of these names in ``docs`` are replaced.

    Rows are ordered by a hash of the text, then one of the id, so equal texts
    are neighbours and share a shard unless they weigh more than the tolerance
    allows.  Inside a shard, rows are shuffled by the hash of their id.  Rows
    move once, with the final exchange.  A null text counts as empty; an empty
    table gives an empty result; repeated rows each get a slot.
    """
    spark = docs.sparkSession
    text, mask = F.coalesce(F.col(text_col), F.lit("")), (1 << 60) - 1
    keyed = docs.withColumns({
        "size": F.octet_length(text).cast("long") + 8,
        "text_crc32": F.crc32(text.cast("binary")),
        "text_key": F.xxhash64(text).bitwiseAND(mask),
        "id_key": F.xxhash64(id_col).bitwiseAND(mask)})
    keys = store(keyed.select("text_key", "id_key", "size"), "shard-keys")
    splitters = find_splitters(keys, n_shards, tolerance)

    total = keys.agg(F.sum("size")).first()[0] or 0
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cells = max(16, 4 * partitions // n_shards, int(total / CELL_BYTES / n_shards))

    def placed(df: DataFrame) -> DataFrame:
        digits = _digits(2 * DIGITS_PER_HASH)
        bounds = F.array(*[F.array(*map(F.lit, s)) for s in splitters]) if splitters else None
        shard = F.size(F.filter(bounds, lambda b: b <= digits)) if splitters else F.lit(0)
        return df.withColumn("shard", shard).withColumn("cell", F.floor(F.col("id_key") / F.lit((1 << 60) / cells)))

    counts = placed(keys).groupBy("shard", "cell").count()
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = store(counts.select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")),
                    "shard-offsets")
    order = Window.partitionBy("shard", "cell").orderBy("id_key", "text_key")
    return (placed(keyed).join(offsets, ["shard", "cell"])
            .withColumn("slot", F.col("offset") + F.row_number().over(order) - 1)
            .select(*[c for c in docs.columns if c not in ("size", "text_crc32", "shard", "slot")],
                    "size", "text_crc32", "shard", "slot"))
