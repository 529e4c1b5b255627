"""Distribute the pairwise comparisons of skewed hash buckets across tasks without dropping any."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmark.llm.tables import materialize_lookup

TILE_KEY = ("bucket", "low_block", "high_block")


def assign_tiles(
    members: DataFrame,
    id_col: str,
    clique_col: str,
    block_size: int,
    weight: Column | int = 1,
) -> DataFrame:
    """Assign each row a ``block`` within its ``bucket`` and replicate it to every tile where it must be compared.

    A tile, identified by ``TILE_KEY``, covers the pairs within one block or between two blocks of about ``block_size``
    rows each. A bucket that fits in one block is a single tile. Rows with the same non-null ``clique_col`` need no
    comparison, so the largest clique (the core) of an oversized bucket gets dedicated blocks that are never paired
    with each other. This keeps the cost of a large duplicate group linear in its size. Use ``weight`` to count a large
    row as several rows.
    """
    clique_sizes = members.groupBy("bucket", clique_col).agg(
        F.sum(F.lit(weight)).alias("n")
    )
    largest_clique = F.max(
        F.when(
            F.col(clique_col).isNotNull(),
            F.struct("n", F.col(clique_col).alias("name")),
        )
    )
    oversized_buckets = (
        clique_sizes.groupBy("bucket")
        .agg(F.sum("n").alias("n"), largest_clique.alias("core"))
        .filter(F.col("n") > block_size)
    )
    core_size = F.coalesce("core.n", F.lit(0))
    layouts = oversized_buckets.select(
        "bucket",
        F.col("core.name").alias("_core"),
        F.ceil((F.col("n") - core_size) / block_size).alias("_n_loose"),
        F.ceil(core_size / block_size).alias("_n_core"),
    )

    # Non-core blocks are numbered before core blocks.
    n_non_core_blocks = F.coalesce("_n_loose", F.lit(1))
    n_core_blocks = F.coalesce("_n_core", F.lit(0))
    in_core = F.col(clique_col) == F.col("_core")
    id_hash = F.xxhash64(id_col)
    block = F.when(
        in_core, n_non_core_blocks + F.pmod(id_hash, n_core_blocks)
    ).otherwise(F.pmod(id_hash, n_non_core_blocks))
    n_partner_blocks = F.when(in_core, n_non_core_blocks).otherwise(
        n_non_core_blocks + n_core_blocks
    )
    partner_block = F.explode(
        F.when(n_partner_blocks > 0, F.sequence(F.lit(0), n_partner_blocks - 1))
    )
    replicated = (
        materialize_lookup(layouts, "bucket")
        .attach(members)
        .select("*", block.alias("block"), partner_block.alias("_partner"))
    )
    return replicated.select(
        *members.columns,
        "block",
        F.least("block", "_partner").alias("low_block"),
        F.greatest("block", "_partner").alias("high_block"),
    )
