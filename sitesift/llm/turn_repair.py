"""Repair of conversations: the cheapest edits after which user and assistant take turns.

A sound conversation has the roles ``(system? (user assistant)+)?``. Every turn is kept, given another role
or deleted, and empty turns can be inserted, at the costs below. Blank and repeated turns must go.

The roles are aligned with each alternating string of a feasible length by edit distance. A shorter string
is the end of a longer one, so one table of costs, filled from the last turn back, serves all lengths. A
quick valid repair gives a first cost, and only those diagonals of the table are filled which a cheaper
repair can touch. Of all lengths with the least cost, the edits read back from the table are compared, and
the first in ASCII order are taken.

Faults, roles and the repaired turns are worked out in Spark expressions; Python sees one letter for each turn.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
_SPACE = " \t\n\x0b\x0c\r"
_NEVER = 1 << 30


def _first_cost(turns: str) -> int:
    """The cost of a valid repair: keep each whole turn that comes next in order, delete the others."""
    want, deleted = "u", 0
    for turn in turns:
        if turn == want:
            want = "a" if want == "u" else "u"
        else:
            deleted += 1
    return DELETE * (deleted + (want == "a"))


def cheapest_edits(codes: str) -> tuple[int, str]:
    """The least cost and its edits, a letter each: Delete, Insert, Keep, Rerole.

    ``codes`` has a letter for each turn: ``s``, ``u``, ``a`` for the roles, ``x`` for any other, a capital
    if the turn is truncated, ``-`` if it must go. Time and memory grow with the number of turns times the
    number of edits.
    """
    turns = codes.replace("-", "")
    n = len(turns)
    limit = _first_cost(turns)
    # Diagonals by surplus: turns minus symbols from some place to the end. Its deletions or insertions cost at least this.
    surplus = np.arange(-(limit // INSERT), limit // DELETE + 1)
    weight = INSERT * surplus
    costs = np.where(surplus <= 0, -weight, _NEVER)
    letters = [np.where(surplus < 0, 1, 9).astype(np.uint8)]
    lead = []  # a system turn that may come first: cost, turn number, length behind it
    for rest in range(1, n + 1):
        turn = turns[n - rest]
        kind = turn.lower()
        if kind == "s" and DELETE * (n - rest) <= limit:
            before = DELETE * (n - rest) + (TRUNCATED if turn == "S" else 0)
            lengths = rest - 1 - surplus
            fits = (lengths >= 2) & (lengths % 2 == 0) & (costs < _NEVER)
            lead += [(before + int(c), n - rest, int(m)) for c, m in zip(costs[fits], lengths[fits], strict=True)]
        length = rest - surplus
        wanted = np.where(length % 2 == 0, kind != "u", kind != "a") * REROLE + (TRUNCATED if turn.isupper() else 0)
        match = np.where(length >= 1, costs + wanted, _NEVER)
        delete = np.append(_NEVER, costs[:-1] + DELETE)
        best = np.where(length >= 0, np.minimum(match, delete), _NEVER)
        best = np.minimum(np.minimum.accumulate((best + weight)[::-1])[::-1] - weight, _NEVER)
        best[length < 0] = _NEVER
        insert = np.append(best[1:] + INSERT, _NEVER)
        letters.append(np.where(delete == best, 0, np.where(insert == best, 1, 2)).astype(np.uint8))
        costs = best

    def edits(rest: int, length: int) -> str:
        found = []
        while rest or length:
            edit = letters[rest][rest - length - surplus[0]]
            if edit == 2:
                found.append("K" if turns[n - rest].lower() == ("a" if length % 2 else "u") else "R")
            else:
                found.append("DI"[edit])
            rest -= edit != 1
            length -= edit != 0
        return "".join(found)

    lengths = n - surplus
    ends = [(int(c), -1, int(m)) for c, m in zip(costs, lengths, strict=True) if m >= 0 and m % 2 == 0] + lead
    least = min(c for c, _, _ in ends)
    audit = min(
        edits(n, m) if first < 0 else "D" * first + "K" + edits(n - first - 1, m) for c, first, m in ends if c == least
    )
    # Turns that must go are deleted where they stand, before anything is inserted there.
    whole, left = [], iter(audit)
    for number, part in enumerate(codes.split("-")):
        if number:
            whole.append("D")
        taken = 0
        while taken < len(part):
            whole.append(next(left))
            taken += whole[-1] != "I"
    return least + DELETE * codes.count("-"), "".join([*whole, *left])


def _result(codes: str) -> tuple[int, str, list[int], list[str | None]]:
    """Cost and edits, and for each repaired turn its number (-1: inserted) and its new role, if it gets one."""
    cost, audit = cheapest_edits(codes)
    numbers, roles, at = [], [], 0
    place = 0  # among users and assistants
    for edit in audit:
        if edit != "D":
            first = edit == "K" and codes[at].lower() == "s"
            numbers.append(-1 if edit == "I" else at)
            roles.append(None if edit == "K" else ("user", "assistant")[place % 2])
            place += not first
        at += edit != "I"
    return cost, audit, numbers, roles


def _edits(codes: pd.Series) -> pd.DataFrame:
    found = {c: _result(c) for c in codes.unique()}
    return pd.DataFrame([found[c] for c in codes], columns=["cost", "audit", "numbers", "roles"])


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Return one row for each conversation: what is wrong with it, the cheapest edits, and the repaired turns.

    Columns: ``conv_id``; ``gaps``, numbers missing between the first and the last turn; ``blank``,
    ``duplicate`` and ``truncated`` turns, each counted under its first fault; ``illegal``, neighbours whose
    roles may not follow each other; ``cost``; ``audit``, the edits' initials; ``repaired``, an array of
    (role, text).

    Turns stand by number, those without one first, and those with equal numbers by role and text. A null
    role or text counts as one space. Rows without a conversation's id form one conversation. Other columns
    are not read; an empty table gives an empty result. One conversation is held in one task, texts included.
    """
    space = F.lit(" ")
    rows = turns.select(
        F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), space).alias("role"), F.coalesce(F.col(text_col).cast("string"), space).alias("text"),
    ).repartition("conv_id")
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    end = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("nth") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated").otherwise("")
    initial = F.left("role", F.lit(1))
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    whole = (
        rows.withColumn("nth", nth).select("conv_id", F.struct("turn", "role", "text", "nth", fault.alias("fault"), kind.alias("kind")).alias("row"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    )
    code = F.transform(
        "rows", lambda r: F.when(r["fault"].isin("blank", "duplicate"), "-").when(r["fault"] == "truncated", F.upper(r["kind"])).otherwise(r["kind"])
    )
    numbers = F.filter("rows.turn", lambda t: t.isNotNull())
    illegal = F.filter("rows", lambda r, i: (i > 0) & ~F.concat(F.get("rows", i - 1)["kind"], r["kind"]).isin("su", "ua", "au"))

    def faults(name: str):
        return F.size(F.filter("rows", lambda r: r["fault"] == name)).cast("long").alias(name)

    repaired = F.transform(
        "edits.numbers",
        lambda number, i: F.struct(
            F.coalesce(F.get("edits.roles", i), F.get("rows.role", number)).alias("role"),
            F.when(number < 0, "").otherwise(F.get("rows.text", number)).alias("text"),
        ),
    )
    edits = F.pandas_udf(_edits, "cost long, audit string, numbers array<int>, roles array<string>")
    return whole.withColumn("edits", edits(F.array_join(code, ""))).select(
        "conv_id",
        F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0)).cast("long").alias("gaps"),
        faults("blank"), faults("duplicate"), faults("truncated"), F.size(illegal).cast("long").alias("illegal"),
        "edits.cost", "edits.audit", repaired.alias("repaired"),
    )
