"""Placement of documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size. The shards take turns in claiming their next free slot until the table is
full, so each holds an equal share of it (or a share in proportion to its
weight), and a shard that joins or leaves moves few slots besides its own. A
document's key hashes to a slot, and the slot names its shard.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime well over a hundred times the number of shards keeps their shares within a hundredth.
SLOTS = 65_537


def _number(text: str) -> int:
    return int.from_bytes(hashlib.sha256(text.encode()).digest()[:8], "big")


def fill_table(shards: list[str], slots: int = SLOTS, turns: dict[str, int] | None = None) -> list[int]:
    """The shard (its place in ``shards``) of every slot.

    ``slots`` must be prime, so that every step visits all slots. ``turns`` gives
    the slots that a shard claims in a row; one where it says nothing.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, one at least and no more than the slots")
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"{slots} is not prime")
    place = [_number(f"place {shard}") % slots for shard in shards]
    step = [_number(f"step {shard}") % (slots - 1) + 1 for shard in shards]
    table, free = [-1] * slots, slots
    while True:
        for k, shard in enumerate(shards):
            for _ in range((turns or {}).get(shard, 1)):
                while table[place[k]] >= 0:
                    place[k] = (place[k] + step[k]) % slots
                table[place[k]] = k
                free -= 1
                if not free:
                    return table


def lookup_table(spark: SparkSession, shards: list[str], slots: int = SLOTS,
                 turns: dict[str, int] | None = None) -> DataFrame:
    """The table as rows of slot and shard; its size is the number of slots, whatever the corpus."""
    filled = " ".join(map(str, fill_table(shards, slots, turns)))
    names = F.array(*map(F.lit, shards))
    return (spark.range(1).select(F.posexplode(F.split(F.lit(filled), " ")).alias("slot", "k"))
            .select("slot", F.get(names, F.col("k").cast("int")).alias("shard")))


def place_rows(rows: DataFrame, shards: list[str], key: Column, slots: int = SLOTS,
               turns: dict[str, int] | None = None) -> DataFrame:
    """Every row with its ``slot`` and ``shard``; equal keys share a shard, a null key has one too.

    Columns of ``rows`` called slot or shard are replaced.
    """
    table = lookup_table(rows.sparkSession, shards, slots, turns)
    hashed = rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return hashed.join(F.broadcast(table), "slot").select(*hashed.columns, "shard")
