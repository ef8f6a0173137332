"""Repair of conversation structure with the fewest edits, by parallel Viterbi.

A sound conversation has at most one system turn, at its start, and then user and
assistant take turns until the assistant has the last word.  Turns can be kept,
given another role, deleted or inserted, and the cheapest way follows from a
Viterbi pass over four states.

A conversation can be longer than a task should hold, so all turns are sorted
once and the passes run on pieces: the turns of one conversation in one sorted
partition.  Every piece starts from a guessed vector of costs.  Cost vectors that
differ only by a constant lead to the same decisions, and different vectors soon
become such ones, so a few fix-up passes over the pieces whose guess was wrong settle
all of them (Maleki, Musuvathi and Mytkowicz, "Parallelizing Dynamic
Programming through Rank Convergence", 2014).  A forward pass along the settled
costs then picks the edits, again guessing the state in which each piece starts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from salesmatch.config import cut_lineage

#: States are named by the last role so far, the first one by nothing.
STATES = ("", "s", "u", "a")
_AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
#: The role that a changed or inserted turn gets in each state.
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
CHANGE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
_NEVER = 1 << 20

Costs = tuple[int, ...]


def _with_insertions(costs: dict[str, int]) -> dict[str, int]:
    """Costs from each state if turns may be inserted first; two lead from any state to every useful one."""
    for _ in range(2):
        costs = {state: min(costs[state], INSERT + costs[_NEXT[state]]) for state in STATES}
    return costs


#: What it takes to end in each state after the last turn.
END: Costs = tuple(_with_insertions({"": 0, "s": _NEVER, "u": _NEVER, "a": 0}).values())


@cache
def _edits(initial: str, fault: str, after: Costs) -> dict[str, dict[str, tuple[int, str]]]:
    """Per state, the cost and next state of every edit of one turn, given the costs ``after`` it."""
    later, found = dict(zip(STATES, after)), {}
    extra = TRUNCATED if fault == "t" else 0
    for state in STATES:
        options = {"D": (DELETE + later[state], state)}
        if fault not in ("b", "d"):
            if (state, initial) in _AFTER:
                kept = _AFTER[state, initial]
                options["K"] = extra + later[kept], kept
            options["R"] = CHANGE + extra + later[_NEXT[state]], _NEXT[state]
        found[state] = options
    return found


@cache
def _before(initial: str, fault: str, after: Costs) -> Costs:
    """The costs before a turn, less their minimum."""
    edits = _edits(initial, fault, after)
    costs = _with_insertions({state: min(cost for cost, _ in edits[state].values()) for state in STATES})
    return tuple(cost - min(costs.values()) for cost in costs.values())


#: The letters of some edits, each with the state after it.
Edits = tuple[tuple[str, str], ...]


@cache
def _step(state: str, initial: str, fault: str, after: Costs) -> Edits:
    """Of the cheapest edits up to and with one turn, those with the least letters."""
    edits = _edits(initial, fault, after)
    costs = _with_insertions({s: min(cost for cost, _ in edits[s].values()) for s in STATES})
    found: Edits = ()
    while True:
        options = edits[state] | {"I": (INSERT + costs[_NEXT[state]], _NEXT[state])}
        letter = min(name for name, (cost, _) in options.items() if cost == costs[state])
        found, state = (*found, (letter, options[letter][1])), options[letter][1]
        if letter != "I":
            return found


#: Insertions after the last turn.
_LAST: dict[str, Edits] = {"": (), "s": (("I", "u"), ("I", "a")), "u": (("I", "a"),), "a": ()}


def costs_before(initials: str, faults: str, after: Costs, guess: Costs | None = None, guessed: Costs | None = None) -> Costs:
    """Costs before all turns of a piece.

    With the result ``guessed`` for other costs ``guess`` after it, the pass ends where both agree.
    """
    for initial, fault in zip(reversed(initials), reversed(faults)):
        if after == guess:
            return guessed
        after = _before(initial, fault, after)
        guess = guess and _before(initial, fault, guess)
    return after


def trace(initials: str, faults: str, after: Costs, state: str) -> tuple[list[Edits], str]:
    """The edits of every turn of a piece that starts in ``state``, and the state after it."""
    costs = [after]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        costs.append(_before(initial, fault, costs[-1]))
    found = []
    for initial, fault, after in zip(initials, faults, reversed(costs[:-1])):
        found.append(_step(state, initial, fault, after))
        state = found[-1][-1][1]
    return found, state


def _ordered(turns: DataFrame) -> DataFrame:
    """All turns, sorted and stored, with their ``place`` in that order."""
    given = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "row"]
    ordered = given.withColumn("row", F.monotonically_increasing_id()).orderBy(*order).drop("row")
    return cut_lineage(ordered.withColumn("place", F.monotonically_increasing_id()), "ordered_turns")


def _faults(ordered: DataFrame) -> DataFrame:
    """``fault`` of every place: ``b`` blank, ``d`` duplicate, ``t`` truncated or ``.`` none."""
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    said = F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text"), 256)
    marked = ordered.select("conv_id", "turn", "place", F.substring(F.concat("role", F.lit(" ")), 1, 1).alias("initial"), last.alias("last"), said.alias("said"))
    first = marked.where("last <> ''").groupBy("conv_id", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    fault = (F.when(F.col("last") == "", "b").when(F.col("is_first").isNull(), "d")
             .when(~F.col("last").isin(".", "!", "?"), "t").otherwise("."))
    return marked.join(first, "place", "left").select("conv_id", "turn", "place", "initial", fault.alias("fault"))


def _pieces(marked: DataFrame) -> DataFrame:
    """One row per conversation and sorted partition: a letter per turn for roles and for faults."""
    piece = F.shiftright("place", 33).alias("piece")
    rows = marked.groupBy("conv_id", piece).agg(F.array_sort(F.collect_list(F.struct("place", "initial", "fault"))).alias("rows"))
    initials = F.col("rows.initial")
    pairs = F.zip_with(F.slice(initials, F.lit(1), F.size("rows") - 1), F.slice(initials, F.lit(2), F.size("rows") - 1), lambda a, b: F.concat(a, b))
    return rows.select("conv_id", "piece", F.col("rows")[0]["place"].alias("place"), F.array_join(initials, "").alias("initials"),
                       F.array_join("rows.fault", "").alias("faults"), F.size(F.filter(pairs, _illegal)).alias("illegal"))


def _illegal(pair: Column) -> Column:
    return ~pair.isin("su", "ua", "au")


def _along() -> WindowSpec:
    """The pieces of a conversation in order, at most one per sorted partition."""
    return Window.partitionBy("conv_id").orderBy("piece")


def _settle(pieces: DataFrame, guess: Column, neighbour: Column, run: Callable[..., object], kind: str) -> DataFrame:
    """Add ``given`` and ``made`` to all pieces: what each starts from, and what ``run`` makes of it for the piece next to it.

    ``neighbour`` is what the other piece has made.  Pieces are run again while that is not what they were given.
    """

    def passes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                if row["given"] != row["wanted"] or row["made"] is None:
                    row["made"] = run(row)
                row["given"] = row.pop("wanted")
            yield pa.RecordBatch.from_pylist(rows, pa.schema([f for f in batch.schema if f.name != "wanted"]))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + f", given {kind}, made {kind}"
    pieces = pieces.withColumns({"given": F.lit(None).cast(kind), "made": F.lit(None).cast(kind)})
    wanted = guess
    while True:
        pieces = cut_lineage(pieces.withColumn("wanted", wanted).mapInArrow(passes, schema), "conversation_pieces")
        wanted = F.coalesce(neighbour, guess)
        if pieces.select("given", wanted.alias("wanted")).where("given <> wanted").isEmpty():
            return pieces


def _list_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of settled pieces, with the place of the turn and the role that it gets, if any."""
    for batch in batches:
        for number, row in enumerate(batch.to_pylist()):
            found, state = trace(row["initials"], row["faults"], tuple(row["costs"]), row["given"])
            edits = [(letter, after, i) for i, edits in enumerate([*found, _LAST[state] if row["is_last"] else ()]) for letter, after in edits]
            costs = [_PRICE[letter] + TRUNCATED * (letter in "KR" and row["faults"][i] == "t") for letter, _, i in edits]
            same = pa.array([number] * len(edits), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"].take(same), batch["piece"].take(same), pa.array(range(len(edits)), pa.int32()),
                 pa.array([letter for letter, _, _ in edits], pa.string()), pa.array(costs, pa.int32()),
                 pa.array([None if letter == "I" else row["place"] + i for letter, _, i in edits], pa.int64()),
                 pa.array([_ROLES[after] if letter in "RI" else None for letter, after, _ in edits], pa.string())],
                ["conv_id", "piece", "step", "edit", "cost", "place", "new_role"])


_PRICE = {"K": 0, "R": CHANGE, "D": DELETE, "I": INSERT}


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find faults in conversations and the cheapest edits that give each a sound structure.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns follow
    each other by ``turn``, nulls first, then role and text.  Blank turns and turns that repeat an
    earlier one's role and text are deleted; a truncated turn, whose last character does not end a
    sentence, costs something to keep.  Of equally cheap edits those with the least letters are taken.

    Returns two tables.  Edits, one row each: ``conv_id``, ``piece`` and ``step`` (their order),
    ``edit`` (K keep, R change role, D delete, I insert), ``cost``, and the ``turn``, ``role`` and
    ``text`` that result.  Reports, one row per conversation: ``conv_id``, ``gaps`` (missing turn
    numbers), ``blank``, ``duplicate`` and ``truncated`` turns, each counted by its first fault, and
    ``illegal`` (neighbours whose roles should not meet).

    Null roles and texts count as one space.  Repeated rows are duplicates.  An empty table gives empty results.
    """
    ordered = _ordered(turns)
    marked = cut_lineage(_faults(ordered), "turn_faults")
    pieces = _settle(_pieces(marked), F.array(*map(F.lit, END)), F.lead("made").over(_along()), lambda row: list(costs_before(
        row["initials"], row["faults"], tuple(row["wanted"]), row["given"] and tuple(row["given"]), row["made"] and tuple(row["made"]))), "array<int>")
    pieces = _settle(pieces.withColumnRenamed("given", "costs").drop("made"), F.lit(""), F.lag("made").over(_along()), lambda row: trace(
        row["initials"], row["faults"], tuple(row["costs"]), row["wanted"])[1], "string")

    kind = turns.schema["conv_id"].dataType.simpleString()
    edits = pieces.withColumn("is_last", F.lead("piece").over(_along()).isNull()).mapInArrow(
        _list_edits, f"conv_id {kind}, piece bigint, step int, edit string, cost int, place bigint, new_role string")
    edits = edits.join(ordered.select("place", "turn", "role", "text"), "place", "left").select(
        "conv_id", "piece", "step", "edit", "cost", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    counts = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"),
        *[F.count_if(F.col("fault") == fault[0]).alias(fault) for fault in ("blank", "duplicate", "truncated")])
    border = F.concat(F.lag(F.right("initials", F.lit(1))).over(_along()), F.left("initials", F.lit(1)))
    met = pieces.select("conv_id", (F.col("illegal") + F.coalesce(_illegal(border).cast("int"), F.lit(0))).alias("illegal"))
    met = met.groupBy(F.col("conv_id").alias("of")).agg(F.sum("illegal").alias("illegal"))
    return edits, counts.join(met, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")


def edit_digests(edits: DataFrame) -> DataFrame:
    """Per conversation the ``cost`` and letters (``audit``) of its edits and ``repaired_sha256``.

    The digest covers the lines ``role:text`` that are left.  Turns stream through it in
    order, so a conversation of any length takes no more memory than its letters.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, cost, letters, text = None, 0, [], None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([conv_id, pa.array([cost], pa.int64()), pa.array(["".join(letters)]), pa.array([text.hexdigest()])],
                                              ["conv_id", "cost", "audit", "repaired_sha256"])

        for batch in batches:
            ids = batch.column(0)
            for i, (edit, price, role, said) in enumerate(zip(*map(pa.Array.to_pylist, batch.columns[1:]))):
                if text is None or ids[i] != conv_id[0]:
                    if text is not None:
                        yield done()
                    conv_id, cost, letters, text, mark = ids.slice(i, 1), 0, [], hashlib.sha256(), ""
                cost += price
                letters.append(edit)
                if edit != "D":
                    text.update(f"{mark}{role}:{said}".encode())
                    mark = "\n"
        if text is not None:
            yield done()

    kind = edits.schema["conv_id"].dataType.simpleString()
    in_order = edits.repartition("conv_id").sortWithinPartitions("conv_id", "piece", "step")
    return in_order.select("conv_id", "edit", "cost", "role", "text").mapInArrow(
        digest, f"conv_id {kind}, cost bigint, audit string, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation with its faults and the digests of its repair."""
    edits, reports = repair_conversations(turns)
    digests = edit_digests(edits).withColumnRenamed("conv_id", "of")
    return reports.join(digests, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
