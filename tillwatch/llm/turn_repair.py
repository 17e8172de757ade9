"""Cheapest repairs of damaged conversations.

A conversation should be an optional system turn followed by pairs of a
user and an assistant turn.  Each turn becomes one symbol for its role and
its fault.  What a turn can do to a conversation is a small table: the
cheapest edits that lead from each state (nothing yet, after the system,
user or assistant turn) to each other one.  Tables of neighbouring turns
combine like matrices, with sums for products and minima for sums.

Re-Pair replaces frequent pairs of neighbouring symbols by new ones, over
many conversations together.  The table of such a rule is computed once,
from the tables of its two parts, and serves every conversation in which
the rule occurs.  Edits are held as ropes, which share their parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.row_streams import packed, unpacked
from tillwatch.llm.small_side import small_side
from tillwatch.session import materialize

BLANKS = " \t\n\x0b\f\r"
#: A symbol is 3 * role + fault, counted from FIRST; any other role comes last.
ROLES, FAULTS, FIRST = "sua", 3, ord("A")
SOUND, USELESS, TRUNCATED = range(FAULTS)
#: Costs of edits; KEEP costs nothing.  Edits of equal cost are chosen by the alphabet.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: Where each role leads, by state: start, after system, after user, after assistant.
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
STATES, ENDS = 4, (0, 3)
#: Least occurrences of a pair that make it a rule.
LEAST_USES = 8
#: Rules are numbered in the supplementary private planes of Unicode.
FIRST_RULE, MOST_RULES = 0xF0000, 0x1FFFE
#: Conversations that share one grammar.
TOGETHER = 4096

Rope = str | tuple
Table = list[list[tuple[int, Rope] | None]]


def rope_text(rope: Rope) -> str:
    """The edits of a rope, one letter each."""
    pieces, stack = [], [rope]
    while stack:
        piece = stack.pop()
        if isinstance(piece, str):
            pieces.append(piece)
        else:
            stack += (piece[1], piece[0])
    return "".join(pieces)


def _before(a: Rope, b: Rope) -> bool:
    """Whether ``a`` comes first in the alphabet; reads both only up to their first difference, and no shared part."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y or isinstance(x, str) and x == y:
            continue
        if isinstance(x, str) and isinstance(y, str):
            return x < y
        if isinstance(x, tuple):
            left += (x[1], x[0])
        else:
            left.append(x)
        if isinstance(y, tuple):
            right += (y[1], y[0])
        else:
            right.append(y)
    return not left and bool(right)


def _better(a: tuple[int, Rope] | None, b: tuple[int, Rope]) -> tuple[int, Rope]:
    """The cheaper of two ways, or the first by the alphabet.

    Two ways of equal cost between the same states never begin with one
    another, so the choice stays right whatever follows.
    """
    if a is None or b[0] < a[0]:
        return b
    return b if b[0] == a[0] and _before(b[1], a[1]) else a


def combine(left: Table, right: Table) -> Table:
    """The table of two neighbouring stretches."""
    out: Table = [[None] * STATES for _ in range(STATES)]
    for i, row in enumerate(left):
        for way, onward in zip(row, right, strict=True):
            if way is None:
                continue
            for j, more in enumerate(onward):
                if more is not None and (out[i][j] is None or way[0] + more[0] <= out[i][j][0]):
                    rope = (way[1], more[1]) if way[1] and more[1] else way[1] or more[1]
                    out[i][j] = _better(out[i][j], (way[0] + more[0], rope))
    return out


def _insertions() -> Table:
    """What inserted turns do between two given ones; more than two never pay."""
    one: Table = [[None] * STATES for _ in range(STATES)]
    for i in range(STATES):
        one[i][i] = (0, "")
        for role in "ua":
            if i in NEXT[role]:
                one[i][NEXT[role][i]] = (INSERT_COST, INSERT)
    return combine(one, one)


GAP = _insertions()


def turn_table(symbol: str) -> Table:
    """The table of one turn and what is inserted before it."""
    role, fault = divmod(ord(symbol) - FIRST, FAULTS)
    out: Table = [[None] * STATES for _ in range(STATES)]
    for i in range(STATES):
        out[i][i] = (DELETE_COST, DELETE)
        if fault == USELESS:
            continue
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for name in "ua":
            if i in NEXT[name]:
                out[i][NEXT[name][i]] = _better(out[i][NEXT[name][i]], (REROLE_COST + extra, REROLE))
        if role < len(ROLES) and i in NEXT[ROLES[role]]:
            j = NEXT[ROLES[role]][i]
            out[i][j] = _better(out[i][j], (extra, KEEP))
    return combine(GAP, out)


def compress(sequences: list[str], least_uses: int = LEAST_USES) -> tuple[list[str], dict[str, tuple[str, str]]]:
    """Re-Pair over all sequences together: the shortened sequences, and each new symbol's pair."""
    rules: dict[str, tuple[str, str]] = {}
    joined = "\n".join(sequences)
    while True:
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
        pairs = (codes[:-1] << 32 | codes[1:])[(codes[:-1] != 10) & (codes[1:] != 10)]
        found, uses = np.unique(pairs, return_counts=True)
        order = np.argsort(-uses, kind="stable")
        often = found[order][uses[order] >= max(least_uses, uses.max(initial=0) // 2)].tolist()
        if not often or len(rules) + len(often) > MOST_RULES:
            return joined.split("\n"), rules
        touched: set[str] = set()
        for pair in ((chr(code >> 32), chr(code & 0xFFFFFFFF)) for code in often):
            # Replacing a pair changes the counts of those that share a symbol with it; they wait for the next round.
            if touched.isdisjoint(pair):
                touched.update(pair)
                symbol = chr(FIRST_RULE + len(rules))
                rules[symbol] = pair
                joined = joined.replace("".join(pair), symbol)


def cheapest_edits(sequences: list[str], least_uses: int = LEAST_USES) -> list[tuple[int, str]]:
    """Cost and edits of the cheapest repair of each sequence of symbols."""
    short, rules = compress(sequences, least_uses)
    tables: dict[str, Table] = {}
    for symbol, parts in rules.items():  # A rule's parts are older than the rule.
        for part in parts:
            if part not in tables:
                tables[part] = turn_table(part)
        tables[symbol] = combine(tables[parts[0]], tables[parts[1]])
    out, known = [], {}
    for sequence in short:
        if sequence not in known:
            level = [tables[s] if s in tables else tables.setdefault(s, turn_table(s)) for s in sequence]
            while len(level) > 1:  # Halving keeps ropes shallow and comparisons few.
                pairs = [combine(*level[i:i + 2]) for i in range(0, len(level) - 1, 2)]
                level = pairs + level[len(level) & ~1:]
            whole, best = combine(level[0], GAP) if level else GAP, None
            for end in ENDS:
                if whole[0][end] is not None:
                    best = _better(best, whole[0][end])
            known[sequence] = best[0], rope_text(best[1])
        out.append(known[sequence])
    return out


def _turns(df: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with what orders those of equal number: their role and text."""
    rows = df.select(
        df[conv].alias("conv"), df[turn].cast("long").alias("turn"), F.coalesce(df[role], F.lit("")).alias("role"),
        F.coalesce(df[text], F.lit("")).alias("text"),
    )
    return rows.select("*", F.substring("text", 1, 32).alias("head"), F.unhex(F.md5("text")).alias("digest"))


def _in_order(rows: DataFrame, *before: str) -> DataFrame:
    """Every conversation in one partition, its turns in order."""
    return rows.repartition("conv").sortWithinPartitions(
        "conv", *before, F.col("turn").asc_nulls_first(), "role", "head", "digest"
    )


def _fault(text: Column) -> Column:
    shown = F.rtrim(text, F.lit(BLANKS))
    cut = ~F.right(shown, F.lit(1)).isin(".", "!", "?")
    return F.when(shown == "", USELESS).when(cut, TRUNCATED).otherwise(SOUND)


def _with_repeats(rows: DataFrame) -> DataFrame:
    """``rows`` with ``repeated``: an earlier turn number of the conversation has the same role and text."""
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    copies = rows.groupBy("conv", "role", "digest").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    copies = copies.where("n > 1").select(F.col("conv").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d"), "first")
    same = F.col("conv").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    found = rows.join(small_side(materialize(copies)), same, "left")
    return found.withColumn("repeated", F.coalesce(place > F.col("first"), F.lit(False)))


def _symbols(rows: Iterable[tuple]) -> tuple[int, int, int, int, str]:
    """Gaps, blank, repeated and truncated turns of one conversation, and a symbol for each turn."""
    symbols, counts = bytearray(), [0, 0, 0]
    low = high = last = None
    distinct = 0
    for _, turn, role, digest, fault, repeated in rows:
        if turn is not None and turn != high:
            low, high, distinct = turn if low is None else low, turn, distinct + 1
        # Copies within a turn number stand together; the first one may stay.
        repeated = repeated or (turn, role, digest) == last
        last = turn, role, digest
        if fault == USELESS or repeated or fault == TRUNCATED:
            counts[0 if fault == USELESS else 1 if repeated else 2] += 1
        place = ROLES.find(role[0]) if role else -1
        symbols.append(FIRST + FAULTS * (place if place >= 0 else len(ROLES)) + (USELESS if repeated else fault))
    return 0 if low is None else high - low + 1 - distinct, *counts, symbols.decode()


def _illegal(symbols: str) -> int:
    """Neighbouring roles other than system-user, user-assistant and assistant-user."""
    roles = (np.frombuffer(symbols.encode(), np.uint8).astype(int) - FIRST) // FAULTS
    return int((~np.isin(10 * roles[:-1] + roles[1:], [1, 12, 21])).sum())


def judge_conversations(
    df: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Faults and cheapest repair of every conversation, one row each.

    ``gaps`` counts missing turn numbers.  ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault: no visible character,
    role and text of an earlier turn, no full stop, exclamation or question
    mark at the end.  ``illegal`` counts neighbouring roles that do not
    follow each other.  ``cost`` and ``audit`` are the cheapest edits:
    K keeps a turn, R gives it another role, D deletes it and I inserts an
    empty one.

    A null role or text counts as empty.  Turns without a number come
    first, and turns of equal number are ordered by role and text, so a
    fully repeated row is a duplicate.  An empty table gives an empty
    result; other columns are ignored.  Turns of a conversation pass
    through one task in order, which keeps one letter of each and no text.
    """
    turns = _turns(df, conv_col, turn_col, role_col, text_col)
    slim = turns.select("conv", "turn", "role", "head", "digest", _fault(F.col("text")).alias("fault"))
    ordered = _in_order(_with_repeats(slim)).select("conv", "turn", "role", "digest", "fault", "repeated")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def judged(rows: Iterator[tuple]) -> Iterator[tuple]:
        found = ((conv, *_symbols(own)) for conv, own in groupby(rows, key=lambda row: row[0]))
        while some := list(islice(found, TOGETHER)):
            for (*start, symbols), edits in zip(some, cheapest_edits([s[-1] for s in some]), strict=True):
                yield *start, _illegal(symbols), *edits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            fields = [(conv_col, first.schema.field(0).type), *((c, pa.int64()) for c in counts), ("audit", pa.string())]
            yield from packed(judged(unpacked(chain([first], batches))), pa.schema(fields))

    kind = turns.schema["conv"].dataType.simpleString()
    return ordered.mapInArrow(run, f"`{conv_col}` {kind}, {', '.join(c + ' long' for c in counts)}, audit string")


def _edited(edits: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of every turn that stands after the edits."""
    state, turns = 0, iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = "assistant" if state == NEXT["u"][0] else "user"
        state = NEXT[role[0]][state]
        yield edit, role, text


def repair_conversations(
    df: DataFrame, judged: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """The turns of ``df`` after the edits that ``judge_conversations`` found: conversation, ``edit``, role and text.

    The turns of a conversation stand together in one partition, in order.
    A conversation whose turns are all deleted has no row.
    """
    turns = _turns(df, conv_col, turn_col, role_col, text_col).withColumn("edits", F.lit(None).cast("string"))
    edits = judged.select(F.col(conv_col).alias("conv"), F.col("audit").alias("edits"))
    # The edits of a conversation come before its turns.
    both = turns.withColumn("kind", F.lit(1)).unionByName(edits.withColumn("kind", F.lit(0)), allowMissingColumns=True)
    ordered = _in_order(both, "kind").select("conv", "edits", "role", "text")

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, own in groupby(rows, key=lambda row: row[0]):
            edits = next(own)[1]
            yield from ((conv, *turn) for turn in _edited(edits, (row[2:] for row in own)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            fields = [(conv_col, first.schema.field(0).type), ("edit", pa.string()), (role_col, pa.string()), (text_col, pa.string())]
            yield from packed(repaired(unpacked(chain([first], batches))), pa.schema(fields))

    kind = turns.schema["conv"].dataType.simpleString()
    return ordered.mapInArrow(run, f"`{conv_col}` {kind}, edit string, `{role_col}` string, `{text_col}` string")


def repair_report(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, repair and SHA-256 of the repaired turns for every ``conv_id`` of ``ids``, also those without a turn.

    The digest is that of lines ``role:text``, joined by line feeds.
    """
    judged = materialize(judge_conversations(conversations))
    repaired = repair_conversations(conversations, judged).select("conv_id", "role", "text")

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, own in groupby(rows, key=lambda row: row[0]):
            digest, before = hashlib.sha256(), ""
            for _, role, text in own:
                digest.update(f"{before}{role}:{text}".encode())
                before = "\n"
            yield conv, digest.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            fields = [("conv_id", first.schema.field(0).type), ("repaired_sha256", pa.string())]
            yield from packed(digests(unpacked(chain([first], batches))), pa.schema(fields))

    kind = judged.schema["conv_id"].dataType.simpleString()
    hashed = repaired.mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")
    found = ids.select("conv_id").distinct().join(judged, "conv_id", "left").join(hashed, "conv_id", "left")
    return found.fillna(0).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
