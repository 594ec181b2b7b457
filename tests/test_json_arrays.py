"""One JSON array read in pieces equals the array parsed whole."""

import json
import os
import random

import pytest

from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from cadence.sources.json_arrays import read_json_array

INNER = StructType().add("a", ArrayType(StructType().add("b", StringType()))).add("c", DoubleType())
SCHEMA = StructType().add("id", LongType()).add("name", StringType()).add("inner", INNER)


@pytest.fixture()
def small_blocks(spark):
    """Cut files every few bytes, so that records, strings and escapes cross the edges."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]

    def use(size):
        for name in names:
            spark.conf.set(name, size)
    yield use
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def made_up(seed, many):
    choose = random.Random(seed)
    for k in range(many):
        name = "".join(choose.choice('ab"\\{}[],: \n字é') for _ in range(choose.randrange(12)))
        yield {"id": k, "name": choose.choice([name, None]),
               "inner": choose.choice([None, {"a": [{"b": name}] * choose.randrange(3), "c": 1.5}, {"a": [{}]}])}


@pytest.mark.parametrize("size", [20, 333, 100_000])
@pytest.mark.parametrize("indent", [None, 2])
def test_pieces_of_any_size(spark, scratch, small_blocks, size, indent):
    rows = list(made_up(size, 60))
    for number, part in enumerate((rows[:40], rows[40:], [])):
        with open(os.path.join(scratch, f"part-{number}.json"), "w", encoding="utf-8") as file:
            json.dump(part, file, indent=indent, ensure_ascii=number == 0)
    small_blocks(size)
    table = read_json_array(spark, scratch, SCHEMA)
    if size < 1000:
        assert spark.read.option("lineSep", "}").text(scratch).rdd.getNumPartitions() > 5
    found = sorted(table.collect(), key=lambda r: r.id)
    assert [r.asDict(recursive=True) for r in found] == [
        {**row, "inner": row["inner"] and {"a": [{"b": x.get("b")} for x in row["inner"]["a"]], "c": row["inner"].get("c")}} for row in rows]


# Broken texts made up for the test.
@pytest.mark.parametrize("text", ['[{"id": 1}', '[{"id": 1},', '[{"id": 1', '[{"id": 1} {"id": 2}]', '{"id": 1}', '[{"id": 1}]]', '[{"id": 1}] x',
                                  '[{"id": 1},]', '[{"id": "no number"}]', '[1]', '[{"id": 1}}]', '[{"name": "open}]', '[', '[{"id": 1, }]', ']'])
@pytest.mark.parametrize("size", [5, 1000])
def test_broken_arrays_fail(spark, scratch, small_blocks, text, size):
    with open(os.path.join(scratch, "part.json"), "w", encoding="utf-8") as file:
        file.write(text)
    small_blocks(size)
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        read_json_array(spark, scratch, SCHEMA).collect()
