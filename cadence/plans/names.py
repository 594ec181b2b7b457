"""Names repaired: credits that the flat layout cut apart, and names that differ by a slip."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.text import LIST_SEPARATOR
from cadence.session import ship_package

READ_TYPE = "array<struct<name:string,status:string>>"


def read_names(pieces: list[str], known: list[set[str]]) -> list[str | None]:
    """One name per entry of ``known``, joined from neighbouring pieces that are all used, in order.

    An entry with known names gets one of them, an empty one any name. A position
    for which several names are possible, or none, is None.
    """
    size = len(pieces)

    def ends(position: int, start: int):
        """(end, name) of every name that may stand at a position and start at a piece."""
        if known[position]:
            for name in known[position]:
                end = start + name.count(LIST_SEPARATOR) + 1
                if end <= size and LIST_SEPARATOR.join(pieces[start:end]) == name:
                    yield end, name
        else:
            for end in range(start + 1, size - (len(known) - position - 1) + 1):
                yield end, None

    # What can follow from the left, then what of it also reaches the end.
    reached = [{0}]
    for position in range(len(known)):
        reached.append({end for start in reached[-1] for end, _ in ends(position, start)})
    names: list[str | None] = [None] * len(known)
    leading = {size} & reached[-1]
    for position in reversed(range(len(known))):
        before, found, many = set(), None, False
        for start in reached[position]:
            for end, name in ends(position, start):
                if end in leading:
                    before.add(start)
                    name = LIST_SEPARATOR.join(pieces[start:end]) if name is None and not many else name
                    many |= found is not None and name != found
                    found = name
        names[position] = None if many else found
        leading = before
    return names


def restored(pieces: pd.Series, known: pd.Series) -> pd.Series:
    """The names of every row and whether each is 'restored' or 'unclear'."""
    def read(row_pieces, row_known):
        names = read_names([] if row_pieces is None else list(row_pieces), [set(names) for names in row_known])
        return [{"name": name, "status": "unclear" if name is None else "restored"} for name in names]
    return pd.Series([read(p, k) for p, k in zip(pieces, known)])


def split_credit_repair(staged: dict[str, DataFrame], artist_records: DataFrame) -> DataFrame:
    """(entity, id, position, artist_id, name, status) of every credited id in staged albums and tracks.

    Where a row has as many pieces of names as ids, they pair up ('whole'). Elsewhere
    a name with ', ' inside was cut, and the pieces are joined again so that every id with known names
    gets one of them: 'restored' where that leaves one name, else 'unclear'. An id's names are known from
    its own records and from rows that credit it alone.
    """
    rows = None
    for entity, table in staged.items():
        part = table.where(F.size("artists_ids_array") > 0).select(
            F.lit(entity).alias("entity"), "id", F.coalesce("artists_array", F.array().cast("array<string>")).alias("pieces"),
            F.col("artists_ids_array").alias("ids"))
        rows = part if rows is None else rows.unionByName(part)
    whole = rows.where(F.size("pieces") == F.size("ids")).select("entity", "id", F.posexplode(F.arrays_zip("ids", "pieces")))
    whole = whole.select("entity", "id", (F.col("pos") + 1).alias("position"), F.col("col.ids").alias("artist_id"),
                         F.col("col.pieces").alias("name"), F.lit("whole").alias("status"))

    cut = rows.where(F.size("pieces") != F.size("ids"))
    credits = cut.select("entity", "id", F.posexplode("ids").alias("position", "artist_id"))
    alone = rows.where((F.size("ids") == 1) & (F.size("pieces") > 0)).select(
        F.get("ids", F.lit(0)).alias("artist_id"), F.array_join("pieces", LIST_SEPARATOR, "").alias("name"))
    # Only names of ids in cut rows are gathered; an artist has few names, however many rows credit it.
    wanted = credits.select("artist_id").distinct()
    known = (artist_records.select(F.col("id").alias("artist_id"), "name").union(alone)
             .join(wanted, "artist_id", "left_semi").groupBy("artist_id").agg(F.collect_set("name").alias("names")))
    found = credits.join(known, "artist_id", "left").groupBy("entity", "id").agg(F.array_sort(F.collect_list(F.struct(
        "position", "artist_id", F.coalesce("names", F.array().cast("array<string>")).alias("names")))).alias("credits"))
    ship_package(artist_records.sparkSession)
    read = cut.select("entity", "id", "pieces").join(found, ["entity", "id"]).withColumn(
        "read", F.pandas_udf(restored, READ_TYPE)("pieces", F.transform("credits", lambda c: c.names)))
    pairs = read.select("entity", "id", F.inline(F.arrays_zip("credits", "read")))
    return whole.unionByName(pairs.select(
        "entity", "id", (F.col("credits.position") + 1).alias("position"), "credits.artist_id", "read.name", "read.status"))


def folded(names: pd.Series) -> pd.Series:
    """Names without accents and case."""
    def fold(name: str) -> str:
        return "".join(c for c in unicodedata.normalize("NFD", name) if not "̀" <= c <= "ͯ").lower()
    return names.map(fold, na_action="ignore")


def _without(text: Column, at: Column) -> Column:
    return F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text)))


def one_edit_apart(left: Column, right: Column) -> Column:
    """Whether texts are equal or differ by one character more, less, changed, or swapped with its neighbour."""
    # A swap is two changes of neighbouring characters; the first character that differs tells where.
    at = F.coalesce(F.get(F.filter(F.sequence(F.lit(1), F.greatest(F.length(left), F.lit(1))), lambda k: F.substring(
        left, k, F.lit(1)) != F.substring(right, k, F.lit(1))), F.lit(0)), F.lit(1))
    swapped = F.concat(F.substring(left, F.lit(1), at - 1), F.substring(left, at + 1, F.lit(1)),
                       F.substring(left, at, F.lit(1)), F.substring(left, at + 2, F.length(left)))
    return (F.levenshtein(left, right) <= 1) | ((F.length(left) == F.length(right)) & (swapped == right))


def near_names(names: DataFrame, others: DataFrame) -> DataFrame:
    """(name, other, edits) of every name (column ``name``) and other one that agree but for accents, case and one edit.

    Two such names become equal when each loses one character or none, so names are joined on
    hashes of all these forms, and only pairs that share one are compared.
    """
    def forms(table: DataFrame, name: str) -> DataFrame:
        form = F.pandas_udf(folded, "string")("name")
        places = F.sequence(F.lit(1), F.length("form"))
        shorter = F.when(F.length("form") > 0, F.transform(places, lambda at: F.xxhash64(_without(F.col("form"), at))))
        shorter = F.coalesce(shorter, F.array().cast("array<bigint>"))
        return (table.select("name").distinct().withColumn("form", form)
                .select(F.col("name").alias(name), F.col("form").alias(f"{name}_form"),
                        F.explode(F.array_distinct(F.concat(F.array(F.xxhash64("form")), shorter))).alias("hash")))

    ship_package(names.sparkSession)
    pairs = forms(names, "name").join(forms(others, "other"), "hash").drop("hash").distinct()
    near = pairs.where(one_edit_apart(F.col("name_form"), F.col("other_form")))
    return near.select("name", "other", F.when(F.col("name_form") == F.col("other_form"), 0).otherwise(1).alias("edits"))


def near_name_artists(credit_only: DataFrame, staging_artists: DataFrame) -> DataFrame:
    """Names that only credits know (name, credits) beside the staged artists' names that they may stand for."""
    staged = staging_artists.groupBy(F.trim("name").alias("name")).agg(F.count("*").alias("artists"))
    near = near_names(credit_only, staged).withColumnRenamed("other", "staged_name")
    return (near.join(credit_only, "name").join(staged.withColumnRenamed("name", "staged_name"), "staged_name")
            .select("name", "staged_name", "edits", "credits", "artists"))
