from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from orderlens.llm import repair

SPACES = "\x20\t\n\x0b\x0c\r"


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Search all edits, cheapest and then smallest letters first, for a legal conversation.

    ``turns`` are (role, fault) pairs. Returns cost, letters and the roles that result.
    """
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, letters, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, list(roles)
        state = (at, roles[-1:])
        if state in seen and not roles.startswith("s") or not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        seen.add(state)
        for role in "ua":
            heapq.heappush(heap, (cost + 3, letters + "I", at, roles + role))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(heap, (cost + 4, letters + "D", at + 1, roles))
            if fault in ("clean", "truncated"):
                more = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + more, letters + "K", at + 1, roles + (role[:1] or "?")))
                for new in "ua":
                    heapq.heappush(heap, (cost + 3 + more, letters + "R", at + 1, roles + new))
    raise AssertionError("no legal conversation found")


def report(turns: list[tuple]) -> tuple:
    """Counts, cost, edits and digest of one conversation's (turn, role, text) rows."""
    turns = sorted(((n, r or "", t or "") for n, r, t in turns), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    faults, seen = [], set()
    for _, role, text in turns:
        said = text.rstrip(SPACES)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "clean" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    numbers = {n for n, _, _ in turns if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, letters, roles = cheapest([(role, fault) for (_, role, _), fault in zip(turns, faults)])
    left, made, rest = iter(turns), [], iter(roles)
    for letter in letters:
        _, role, text = (0, "", "") if letter == "I" else next(left)
        if letter != "D":
            new = next(rest)
            made.append((role if letter == "K" else {"u": "user", "a": "assistant"}[new]) + ":" + text)
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, letters, hashlib.sha256("\n".join(made).encode()).hexdigest())


def test_plans_equal_a_search_of_all_edits():
    rng = random.Random(3)
    for _ in range(3000):
        turns = [(rng.choice(["system", "user", "user", "assistant", "tool"]), rng.choice(["clean"] * 4 + list(repair.FAULTS))) for _ in range(rng.randint(0, 7))]
        assert repair.plan("".join(repair.symbol(r[0], f) for r, f in turns)) == cheapest(turns)[:2], turns


@pytest.mark.parametrize("turn", ["u", "a", "s", "U", "-", "o"])
def test_long_runs_equal_single_steps(turn, monkeypatch):
    whole = [repair.plan("ua" + turn * n + "sau") for n in (1, 2, 3, 7, 64, 1000, 9001)]
    repair.power.cache_clear()
    monkeypatch.setattr(repair, "MAX_POWER", 0)
    assert [repair.plan("ua" + turn * n + "sau") for n in (1, 2, 3, 7, 64, 1000, 9001)] == whole


def test_report_and_repaired_turns(spark):
    # Made-up turns, many of them damaged on purpose.
    rng = random.Random(8)
    texts = ["Fine.", "Fine?", "cut off", "", " \t", "Yes!\n", "wide ", " ", "Long enough to need more than forty characters. A", "Long enough to need more than forty characters. B", None]
    made = {conv: [(rng.choice([None, *range(9)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]), rng.choice(texts)) for _ in range(rng.randint(1, 6))] for conv in range(250)}
    made[None] = [(0, "user", "Hi."), (0, "user", "Hi."), (5, "assistant", "x" * 3_000_000 + ".")]
    made[900] = [(n, "user" if n % 2 else "assistant", f"Turn {n}.") for n in range(1, 1500)]
    table = spark.createDataFrame([(conv, *turn, "clash", 1) for conv, turns in made.items() for turn in turns], "conv_id long, turn long, role string, text string, fault string, h1 int")
    known = spark.createDataFrame([(c,) for c in [*made, 901, 901]], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repair.repair_report(table, known).collect()}
    expected = {conv: report(turns) for conv, turns in made.items() if conv != 900}
    long = got.pop(900)
    assert long[:6] == (0, 0, 0, 0, 0, 3) and long[6] == "K" * 1499 + "I"
    assert got.pop(901) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == expected

    left = {}
    for r in sorted(repair.repaired_conversations(table).collect(), key=lambda r: (r.conv_id or -1, r.turn)):
        left.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for conv, found in expected.items():
        assert hashlib.sha256("\n".join(left.get(conv, [])).encode()).hexdigest() == found[-1]
    assert repair.repair_report(table.limit(0)).collect() == [] and repair.repaired_conversations(table.limit(0)).collect() == []
