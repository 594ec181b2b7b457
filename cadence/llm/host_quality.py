"""Quality rules with a verdict on the host.

Every document is measured against fixed rules. A host's share of documents that
break any of them is shrunk towards that of all hosts by a beta prior fitted to
them, so that few documents prove little. Documents of a host that fails too
often must pass the stricter rules as well; elsewhere the basic ones are enough.
A document that passes every rule is never dropped for the company it keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.storage import stored
from cadence.llm.words import bind, words

WINDOW = 5
SYMBOLS = "#*$%&|<>"

#: Basic rules: a document that breaks one goes.
BASE_FAILED = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"
#: Stricter rules, for documents of hosts in bad standing.
STRICT_FAILED = "10 * n_symbols > n_words or 10 * n_dup_lines > 3 * n_lines or word_chars < 3 * n_words or word_chars > 12 * n_words"
#: A host is in bad standing if more than this share of its documents breaks a rule, basic or stricter, after shrinking.
WORST_RATE = 0.5


def repeated_words(found: Column) -> Column:
    """How many words lie in a window of five words that occurs twice or more, its first time included."""
    def covered(starts: Column) -> Column:
        # Windows overlap: each adds the words up to the next one's start.
        return F.aggregate(F.sequence(F.lit(1), F.size(starts)), F.lit(0), lambda total, k: total + F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, k) - F.get(starts, k - 1), F.lit(WINDOW))))

    def starts_of_repeats(ordered: Column) -> Column:
        def repeated(k: Column) -> Column:
            own = F.get(ordered, k).getField("window")
            return (F.coalesce(own == F.get(ordered, k - 1).getField("window"), F.lit(False))
                    | F.coalesce(own == F.get(ordered, k + 1).getField("window"), F.lit(False)))
        places = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), repeated)
        return F.array_sort(F.transform(places, lambda k: F.get(ordered, k).getField("at")))

    def in_windows(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, at: F.struct(h.alias("window"), at.alias("at")))
        repeats = bind(F.sort_array(placed), lambda ordered: bind(starts_of_repeats(ordered), covered))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(repeats)

    def hashed(all_words: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(all_words) - WINDOW),
                           lambda at: F.xxhash64(*(F.get(all_words, at + k) for k in range(WINDOW))))

    return F.when(F.size(found) < WINDOW, 0).otherwise(bind(hashed(found), in_windows)).cast("long")


def measure(documents: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = bind(words(text), lambda found: F.struct(F.size(found).cast("long").alias("n_words"),
                                                     repeated_words(found).alias("n_repeat_words")))
    line_counts = bind(lines, lambda found: F.struct(
        F.size(found).cast("long").alias("n_lines"),
        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines")))
    spaces = " \t\n\x0b\x0c\r"
    return documents.withColumns({
        "_words": counts, "_lines": line_counts,
        "word_chars": F.length(F.translate(text, spaces, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
    }).withColumns({"n_words": F.col("_words.n_words"), "n_repeat_words": F.col("_words.n_repeat_words"),
                    "n_lines": F.col("_lines.n_lines"), "n_dup_lines": F.col("_lines.n_dup_lines"),
                    }).drop("_words", "_lines")


def host_rates(judged: DataFrame) -> DataFrame:
    """One row per source: how many documents it has, how many break a rule, and the shrunken rate.

    The prior's mean and strength come from the hosts' own rates by the method of
    moments. Hosts that differ no more than chance would have them give a strong
    prior, hosts that differ much a weak one.
    """
    broken = F.col("base_failed") | F.expr(STRICT_FAILED)
    hosts = stored(judged.groupBy("source").agg(F.count("*").alias("n"), F.sum(broken.cast("long")).alias("failed")), "host-failures")
    moments = (hosts.withColumn("rate", F.col("failed") / F.col("n"))
               .agg((F.sum("failed") / F.sum("n")).alias("mean"), F.var_pop("rate").alias("spread"),
                    F.avg(1 / F.col("n")).alias("chance")))
    # Spread between hosts = mean (1 - mean) (1 + strength * chance) / (1 + strength), about.
    moments = moments.selectExpr(
        "mean", "mean * (1 - mean) as most", "spread", "chance").selectExpr(
        "mean", "greatest(1.0, least(1000.0, coalesce(try_divide(most - spread, spread - most * chance), 1000.0))) as strength",
        "spread > most * chance as differ")
    prior = moments.selectExpr("struct(mean, if(differ, strength, 1000.0) as strength) as prior")
    return (hosts.withColumn("prior", prior.scalar())
            .selectExpr("source", "n", "failed", "(failed + prior.mean * prior.strength) / (n + prior.strength) as rate"))


def judge(documents: DataFrame) -> DataFrame:
    """The measures of every document with base_failed, host_rate and kept, without its text.

    Repeated rows get equal verdicts. A null source is a host of its own.
    """
    measured = measure(documents.select("doc_id", "source", "text"))
    judged = stored(measured.withColumn("row", F.xxhash64("text")).drop("text")
                    .withColumn("base_failed", F.expr(BASE_FAILED)), "quality-measures")
    rates = stored(host_rates(judged).selectExpr("source as host", "rate as host_rate"), "host-rates")
    return (judged.join(rates, F.col("source").eqNullSafe(F.col("host"))).drop("host")
            .withColumn("kept", ~F.col("base_failed") & ~((F.col("host_rate") > WORST_RATE) & F.expr(STRICT_FAILED))))


def keep_good(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the rules and their host's verdict keep, with their columns as they are."""
    bad = judge(documents).where(~F.col("kept")).select(F.col("doc_id").alias("_id"), F.col("row").alias("_row")).distinct()
    return documents.join(bad, documents["doc_id"].eqNullSafe(bad["_id"]) & (F.xxhash64(documents["text"]) == bad["_row"]), "left_anti")
