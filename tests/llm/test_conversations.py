import hashlib
import itertools
import random
import re

from kvartal.llm.conversations import conversation_digests, parse, repair_conversations, turn_cells


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append(fault)
    return out


def every_repair(rows):
    """The best of all repairs with up to two turns inserted at each place."""
    best = None
    inserts = ["", "u", "a", "ua", "au"]
    for own in itertools.product(["K", "Ru", "Ra", "D"], repeat=len(rows)):
        cost, parts = 0, []
        for edit, (role, _), fault in zip(own, rows, faults(rows), strict=True):
            if edit != "D" and fault in ("blank", "duplicate"):
                break
            cost += {"K": 0, "D": 3}.get(edit, 2) + (edit != "D" and fault == "truncated")
            parts.append("" if edit == "D" else role[:1] if edit == "K" else edit[1])
        else:
            for gaps in itertools.product(inserts, repeat=len(rows) + 1):
                roles = gaps[0] + "".join(a + b for a, b in zip(parts, gaps[1:], strict=True))
                if re.fullmatch("(s?(ua)+)?", roles):
                    edits = "I" * len(gaps[0]) + "".join(e[0] + "I" * len(g) for e, g in zip(own, gaps[1:], strict=True))
                    found = cost + 2 * sum(map(len, gaps)), edits
                    best = min(best or found, found)
    return best


# Made-up turns, some of them faulty.
TURNS = [("user", "Hi."), ("assistant", "Hello!"), ("system", "Be kind."), ("user", "so"), ("tool", "ok."), ("assistant", " \n"), (" ", "x?")]


def test_cells_equal_the_best_of_all_repairs():
    chance = random.Random(4)
    for n in (1, 2, 3, 3, 3, 3):
        for _ in range(12):
            rows = chance.choices(TURNS, k=n)
            cells = parse([turn_cells(role[:1], fault) for (role, _), fault in zip(rows, faults(rows), strict=True)])
            assert min(cells[end] for end in (("", ""), ("", "a")) if end in cells) == every_repair(rows), rows


def test_any_split_gives_the_same_cells():
    chance = random.Random(5)
    for _ in range(30):
        turns = [turn_cells(chance.choice("suax"), chance.choice([None, "blank", "truncated"])) for _ in range(9)]
        whole = parse(turns)
        for i in range(1, 9):
            assert parse([parse(turns[:i]), parse(turns[i:])]) == whole


def test_reports_and_repaired_turns(spark):
    chance = random.Random(6)
    talks = {i: [(chance.choice([None, *range(9)]), *chance.choice(TURNS)) for _ in range(chance.randrange(1, 4))] for i in range(40)}
    talks[None] = [(0, None, None), (1, "user", "Hi.")]
    talks[77] = [(i // 2, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3001)]  # longer than a span
    rows = [(conv, *turn, "x") for conv, turns in talks.items() for turn in turns]
    chance.shuffle(rows)
    repair = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string"))
    report = {r["conv_id"]: r for r in repair.report.collect()}
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repair.turns).collect()}
    made = {}
    for r in repair.turns.orderBy("at", "part").collect():
        made.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert report.keys() == talks.keys()
    for conv, turns in talks.items():
        # Nulls first, as a single space.
        ordered = sorted((-1 if t is None else t, r or " ", x or " ") for t, r, x in turns)
        plain, row = [(r, x) for _, r, x in ordered], report[conv]
        numbers = {t for t, _, _ in turns if t is not None}
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        for name in ("blank", "duplicate", "truncated"):
            assert row[name] == faults(plain).count(name)
        initials = "".join(r[0] for r, _ in plain)
        assert row["illegal"] == sum(initials[i : i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))
        if conv != 77:
            assert (row["cost"], row["audit"]) == every_repair(plain)
        left = made.get(conv, [])
        assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in left))
        kept = [x for (_, x), e in zip(plain, row["audit"].replace("I", ""), strict=True) if e != "D"]
        assert [x for _, x in left if x] == kept and len(left) == len(kept) + row["audit"].count("I")
        assert digests.get(conv) == (hashlib.sha256("\n".join(f"{r}:{x}" for r, x in left).encode()).hexdigest() if left else None)


def test_empty_table(spark):
    repair = repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert repair.report.count() == repair.turns.count() == conversation_digests(repair.turns).count() == 0
