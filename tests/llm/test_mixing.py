import pytest

from kvartal.llm.mixing import fair_mix, source_targets


def mix(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    return [r.asDict() for r in fair_mix(docs, **options).collect()]


def filled_targets(sizes, weights, budget, passes):
    """Targets found by sharing out again and again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, total = {}, budget * sum(sizes.values())
    while len(target) < len(sizes):
        rest = [s for s in names if s not in target]
        left = total - sum(target.values())
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if share[s] > passes * sizes[s]]
        target.update({s: passes * sizes[s] for s in over} or share)
    return target


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 100, "b": 2000, "c": 300},
        {"a": 5000, "b": 10, "c": 20, "é": 4000, None: 700},
        {"a": 50},
        {"B": 1, "a": 1, "Z": 1, "b": 1000},
    ],
)
def test_targets_match_repeated_sharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r["source"]: r["target"] for r in source_targets(rows).collect()}
    assert got == pytest.approx(filled_targets(sizes, (3, 1, 2), 1.5, 2))


def test_taken_words_come_near_each_target_and_reruns_agree(spark):
    rows = [(i, "w " * (i % 37 + 1), "hot" if i % 3 else f"s{i % 5}", "x") for i in range(3000)]
    first, second = mix(spark, rows), mix(spark, rows)
    assert {r["doc_id"]: r for r in first} == {r["doc_id"]: r for r in second}
    taken, target = {}, {}
    for r in first:
        assert r["size"] == r["doc_id"] % 37 + 1
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
    for source, words in taken.items():
        assert abs(words - target[source]) <= 2 * 37
    assert sum(taken.values()) <= sum(target.values()) + 1e-6


def test_odd_rows(spark):
    rows = [(1, None, "a", "x"), (2, "", "a", "x"), (3, "one", None, "x"), (3, "one", None, "x"), (None, "two words", "b", "x")]
    got = mix(spark, rows)
    assert sorted(r["size"] for r in got) == [0, 0, 1, 1, 2]
    assert all(r["taken"] == 0 for r in got if not r["size"])
    assert mix(spark, []) == []
    assert [r["taken"] for r in mix(spark, [(1, " \t", "a", "x")])] == [0]
