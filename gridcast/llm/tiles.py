"""Partition the pairwise comparisons within a large group into tiles of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)


def assign_tiles(members_df: DataFrame, is_main: Column) -> DataFrame:
    """Hash each ``node`` into a ``block`` and replicate it to every tile (``low``, ``high``) that includes the block.

    Main members of a group need no comparison with each other. They are spread over ``main_blocks``, which
    pair only with ``other_blocks``. There must be at least one of the latter, and each pairs with every block.
    """
    num_main = col("main_blocks")
    num_other = col("other_blocks")
    node_hash = F.hash("node")
    block = when(is_main, num_other + pmod(node_hash, num_main)).otherwise(
        pmod(node_hash, num_other)
    )
    partner_blocks = sequence(
        lit(0), when(is_main, num_other).otherwise(num_other + num_main) - 1
    )
    return (
        members_df.select(
            "*", block.alias("block"), explode(partner_blocks).alias("partner")
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("main_blocks", "other_blocks", "partner")
    )
