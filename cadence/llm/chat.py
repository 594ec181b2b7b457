"""One chat format for conversations that come in different layouts.

A table's nested field paths are hashed, and the hash selects a declarative
mapping to canonical turns of role and text. Turns are then written in a
template that marks their bounds. Control strings inside texts are escaped, so
that no text can pose as a turn, and every text can be read back unchanged.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from cadence.llm.arrow import map_batches

#: Field paths of a known layout -> its turns, as an array of role and text.
LAYOUTS = {
    ("role", "text"): "array(struct(role, text))",
    ("role", "content"): "array(struct(role, content as text))",
    ("messages[].content", "messages[].role"): "transform(messages, m -> struct(m.role as role, m.content as text))",
    ("conversations[].from", "conversations[].value"):
        "transform(conversations, m -> struct(decode(m.from, 'human', 'user', 'gpt', 'assistant', m.from) as role, m.value as text))",
    ("completion", "prompt"): "array(struct('user' as role, prompt as text), struct('assistant' as role, completion as text))",
    ("answer", "question"): "array(struct('user' as role, question as text), struct('assistant' as role, answer as text))",
    ("input", "instruction", "output"):
        "array(struct('user' as role, concat_ws('\\n\\n', instruction, nullif(input, '')) as text), struct('assistant' as role, output as text))",
}

START, END = "<|im_start|>", "<|im_end|>"
#: Control strings of common chat templates: a first character and the rest. A backslash between them breaks one.
CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|s>|/s>|INST\]|/INST\])"


def field_paths(kind: DataType, path: str = "") -> list[str]:
    """The paths of all leaf fields, ``[]`` standing for the items of an array."""
    if isinstance(kind, StructType):
        return [leaf for field in kind for leaf in field_paths(field.dataType, f"{path}.{field.name}" if path else field.name)]
    return field_paths(kind.elementType, f"{path}[]") if isinstance(kind, ArrayType) else [path]


def fingerprint(paths: list[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def canonical_turns(rows: DataFrame, key: str = "conv_id", order: str | None = None) -> DataFrame:
    """(conv_id, turn, role, text) of a table in any known layout.

    ``order`` names the column that orders the rows of a conversation, where
    turns are rows. Fields that no layout uses do not count. Where a table has
    the fields of several layouts, each row is read by the first one in ``LAYOUTS`` that it fills;
    a row with nothing in any of them fails the job. A null role or text is empty; a null list of messages has no turns.
    """
    used = {path for layout in LAYOUTS for path in layout}
    found = {path for path in field_paths(rows.schema) if path in used and path not in (key, order)}
    mappings = {fingerprint(layout): turns for layout, turns in LAYOUTS.items()}
    fitting = [layout for layout in LAYOUTS if found.issuperset(layout)]
    if not fitting:
        raise ValueError(f"no known layout has the fields {sorted(found)}")
    said = F.expr(mappings[fingerprint(fitting[0])])
    if len(fitting) > 1:
        columns = [{re.split(r"[.\[]", path)[0] for path in layout} for layout in fitting]
        shared = {c for k, own in enumerate(columns) for c in own if any(c in other for other in columns[:k] + columns[k + 1:])}
        # What only one layout has tells most; a column that several share still beats nothing at all.
        tests = [(own - shared, layout) for own, layout in zip(columns, fitting)] + list(zip(columns, fitting))
        choices = [F.when(F.coalesce(*(F.col(c).isNotNull() | F.lit(None) for c in sorted(own))), F.expr(mappings[fingerprint(layout)]))
                   for own, layout in tests if own]
        said = F.coalesce(*choices, F.raise_error(F.lit("a row fills none of the known layouts")))
    turns = F.posexplode(said).alias("place", "said")
    turn = F.col(order) if order else F.col("place")
    return (rows.select(F.col(key).alias("conv_id"), *([F.col(order)] if order else []), turns)
            .select("conv_id", turn.cast("long").alias("turn"), F.coalesce("said.role", F.lit("")).alias("role"),
                    F.coalesce("said.text", F.lit("")).alias("text")))


def escape(text: Column) -> Column:
    """Put one backslash more into every control string, broken ones included."""
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", r"$1$2$3")


def format_turns(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """(conv_id, turn, formatted, loss_start, loss_length); a conversation is its rows' text in order.

    The loss mask covers the texts of the role ``learn``, in characters from
    ``loss_start`` on. Line ends in a role are written as ``\\n``.
    """
    role = F.replace(F.replace(escape(F.col("role")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head, body = F.concat(F.lit(START), role, F.lit("\n")), escape(F.col("text"))
    return turns.select("conv_id", "turn", F.concat(head, body, F.lit(END + "\n")).alias("formatted"),
                        F.char_length(head).alias("loss_start"),
                        F.when(F.col("role") == learn, F.char_length(body)).otherwise(-1).alias("loss_length"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """Add role, text and learned (the text under the loss mask, null if it covers none), all read from ``formatted``."""
    line = F.col("formatted")
    head = F.instr(line, "\n")
    role = F.substring(line, F.lit(len(START) + 1), head - len(START) - 1)
    # Written line ends come back first where their backslash is not itself escaped.
    role = F.regexp_replace(role, r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
    body = F.substring(line, head + 1, F.char_length(line) - head - len(END) - 1)
    learned = F.substring(line, F.col("loss_start") + 1, F.col("loss_length"))
    return formatted.withColumns({"role": unescape(F.replace(role, F.lit("\\\\"), F.lit("\\"))), "text": unescape(body),
                                  "learned": F.when(F.col("loss_length") >= 0, unescape(learned))})


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Format every conversation (conv_id, turn, role, text), read it back and sum up what was read.

    Rows go by turn; those of one turn by role and text. A task reads its
    conversations turn by turn and keeps only running sums, however long one is.
    """
    def add_up(batches):
        now, sums = None, None

        def row():
            key, (turns, said, loss, learned, chars) = now[0], sums
            return {"conv_id": key, "n_turns": turns, "turns_sha256": said.hexdigest(), "loss_chars": loss,
                    "loss_sha256": learned.hexdigest(), "formatted_chars": chars}

        for batch in batches:
            done = []
            for key, role, text, learned, chars in zip(*(batch.column(k).to_pylist() for k in range(5))):
                if now != (key,):
                    if now:
                        done.append(row())
                    now, sums = (key,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                sums[0] += 1
                sums[1].update(f"{role}\n{text}\n".encode())
                if learned is not None:
                    sums[2] += len(learned)
                    sums[3].update(learned.encode())
                sums[4] += chars
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if now:
            yield pa.RecordBatch.from_pylist([row()], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    read = read_turns(format_turns(canonical_turns(conversations, order="turn")))
    in_order = (read.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
                .select(F.col("conv_id").cast("long"), "role", "text", "learned", F.char_length("formatted").cast("long").alias("chars")))
    return map_batches(in_order, add_up, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                         "loss_sha256 string, formatted_chars long")
