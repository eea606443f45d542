"""Chat records of different layouts as one marked-up text each.

Sources keep a dialogue as a list of messages, as a prompt with its answer or
as an instruction, under names of their own.  The nested field paths that a
record fills are hashed, and the hash picks the mapping, declared in
``LAYOUTS``, that turns the record into canonical turns.  These become one
text in which marks part the turns, with a mask of what a model should learn.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN, CLOSE = "<turn>", "</turn>\n"


@dataclass(frozen=True)
class Layout:
    """Field paths that a record has, and the SQL of its turns as an array of (role, text).

    Of the ``optional`` paths a record may have any.
    """

    name: str
    paths: tuple[str, ...]
    turns: str
    optional: tuple[str, ...] = ()


def _turns(*pairs: tuple[str, str]) -> str:
    """The SQL of turns with fixed roles; a turn whose field is missing is left out."""
    turns = ", ".join(f"if({text} is null, null, named_struct('role', '{role}', 'text', {text}))" for role, text in pairs)
    return f"array_compact(array({turns}))"


LAYOUTS = [
    Layout("messages", ("messages[].role", "messages[].content"), "transform(messages, m -> named_struct('role', m.role, 'text', m.content))"),
    Layout(
        "shared dialogue", ("conversations[].from", "conversations[].value"),
        "transform(conversations, m -> named_struct('role', "
        "case m.`from` when 'human' then 'user' when 'gpt' then 'assistant' else m.`from` end, 'text', m.value))",
    ),
    Layout("prompt", ("prompt", "response"), _turns(("user", "prompt"), ("assistant", "response"))),
    Layout(
        "question", ("question", "response"), _turns(("system", "system_prompt"), ("user", "question"), ("assistant", "response")),
        optional=("system_prompt",),
    ),
    Layout(
        "instruction", ("instruction", "output"),
        _turns(("user", "concat(instruction, if(coalesce(input, '') = '', '', '\\n\\n' || input))"), ("assistant", "output")), optional=("input",),
    ),
]


def field_paths(kind: T.DataType, at: str = "") -> list[str]:
    """Every leaf below a type, as in ``messages[].role``."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{at}[]")
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)]
    return [at]


def _fingerprint(paths) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(F.array_compact(F.array(*paths))), "\n"))


def canonical_turns(records: DataFrame, layouts: list[Layout] = LAYOUTS) -> DataFrame:
    """``records`` with their ``layout`` and its ``turns``, an array of (role, text).

    A record has the paths below each top-level field that is not null, as far
    as some layout names them; other fields don't matter.  Records that fit no
    layout have a null ``layout`` and no turns.  A null role or text counts as
    empty, and so does a null turn.  Columns with these two names are replaced.
    """
    known = {p for layout in layouts for p in layout.paths + layout.optional}
    there = [p for p in field_paths(records.schema) if p in known]
    filled = {p: F.when(F.col(f"`{p.split('.')[0].removesuffix('[]')}`").isNotNull(), F.lit(p)) for p in there}
    name, turns = F.lit(None).cast("string"), F.array().cast("array<struct<role:string,text:string>>")
    # A layout may need a column that these records lack altogether.
    lacking = {p: p.split(".")[0] for layout in layouts for p in layout.optional if p not in there}
    for layout in layouts:
        if not set(layout.paths) <= set(there):
            continue
        some = [()]
        for path in layout.optional:
            some += [(*chosen, path) for chosen in some] if path in there else []
        prints = [_fingerprint([F.lit(p) for p in (*layout.paths, *chosen)]) for chosen in some]
        fits = F.col("__print").isin(*prints)
        name, turns = F.when(fits, layout.name).otherwise(name), F.when(fits, F.expr(layout.turns)).otherwise(turns)
    full = records.withColumn("__print", _fingerprint(filled.values() or [F.lit(None).cast("string")]))
    full = full.withColumns({c: F.lit(None).cast("string") for c in lacking.values()}) if lacking else full
    whole = F.transform(turns, lambda t: F.struct(*[F.coalesce(t[c], F.lit("")).alias(c) for c in ("role", "text")]))
    return full.withColumns({"layout": name, "turns": whole}).drop("__print", *lacking.values())


def _escaped_role(role: Column) -> Column:
    """A role stands in one line and can't hold a mark."""
    for plain, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def _plain_role(role: Column) -> Column:
    for plain, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def escaped(text: Column) -> Column:
    """``text`` with one more backslash in whatever looks like a mark, escaped or not."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def with_chat(records: DataFrame, learn: str = "assistant") -> DataFrame:
    """``records`` (with ``turns``) as one text each, ``formatted``, and the mask ``loss``.

    The mask has one entry per turn: skip ``skip`` characters from where the
    last entry ended, and the ``take`` characters that follow count.  Only
    texts of the role ``learn`` count, without marks.  A record without turns
    is an empty text.  Columns with these two names are replaced.
    """
    parts = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(OPEN), _escaped_role(t["role"]), F.lit("\n")).alias("head"), escaped(t["text"]).alias("body"), (t["role"] == learn).alias("counts")
        ),
    )

    def entry(part: Column, i: Column) -> Column:
        before = F.length(part["head"]) + F.when(i > 0, len(CLOSE)).otherwise(0)
        body = F.length(part["body"])
        return F.struct(
            F.when(part["counts"], before).otherwise(before + body).alias("skip"), F.when(part["counts"], body).otherwise(0).alias("take")
        )

    found = records.withColumn("__parts", parts)
    text = F.array_join(F.transform("__parts", lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE))), "")
    return found.withColumns({"formatted": text, "loss": F.transform("__parts", entry)}).drop("__parts")


def _blocks(formatted: str) -> Column:
    """What stands before each closing mark."""
    found = F.split(formatted, CLOSE)
    return F.slice(found, 1, F.size(found) - 1)


def turns_of(formatted: str) -> Column:
    """The turns that a formatted text was made of."""

    def turn(block: Column) -> Column:
        role = F.substring_index(F.substring(block, len(OPEN) + 1, F.length(block)), "\n", 1)
        text = F.substring(block, len(OPEN) + F.length(role) + 2, F.length(block))
        return F.struct(_plain_role(role).alias("role"), unescaped(text).alias("text"))

    return F.transform(_blocks(formatted), turn)


def learned_text(formatted: str, loss: str) -> Column:
    """All characters under the mask, unescaped, in one text."""

    def part(block: Column, entry: Column, i: Column) -> Column:
        return unescaped(F.substring(block, entry["skip"] - F.when(i > 0, len(CLOSE)).otherwise(0) + 1, entry["take"]))

    both = F.transform(F.arrays_zip(_blocks(formatted).alias("block"), F.col(loss).alias("entry")), lambda x, i: part(x["block"], x["entry"], i))
    return F.array_join(both, "")


def chat_digests(records: DataFrame) -> DataFrame:
    """Formats chat records of any known layout, and sums up what is read back from the texts."""
    found = with_chat(canonical_turns(records)).select("conv_id", "formatted", "loss")
    found = found.select("conv_id", "formatted", turns_of("formatted").alias("turns"), learned_text("formatted", "loss").alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
