import random

import pyarrow as pa
import pytest

from kvartal.llm.language import identify_languages, learn_languages
from kvartal.llm.shared import worker_cache
from kvartal.llm.toxicity import Lexicon, LexiconAutomaton, ToxicityScorer, add_toxicity, choose_terms, learn_lexicon


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_automaton_accepts_one_error():
    automaton = LexiconAutomaton(Lexicon({"rascal": 1.0, "dunce": 1.0, "oaf": 1.0}))
    variants = {"oaf", "oaff", "of"}
    for term in ("rascal", "dunce"):
        for i in range(len(term) + 1):
            variants |= {term[:i] + c + term[i:] for c in "axr"} | {term[:i] + term[i + 1 :], term[:i] + "x" + term[i + 1 :]}
            variants |= {term[:i] + "xx" + term[i + 1 :]}
    for word in sorted(variants - {""}):
        near = [(edit_distance(word, t), t) for t in ("rascal", "dunce", "oaf")]
        wrong, term = min(near)
        right = wrong == 0 or (wrong == 1 and len(term) >= 5)
        assert automaton.match(word) == ((term, wrong) if right else None), word


def test_masked_terms_are_found():
    # Made-up spellings of mild insults.
    scorer = ToxicityScorer(Lexicon({"rascal": 0.95, "dunce": 0.95, "knav*": 0.95}, innocent=frozenset({"ounce"})))
    for word in ("r4scal", "ras*al", "(dun-e!)", "4ascal", "ascal", "xrascal", "$unce", "*unce,", "r.ascal", "rasca1"):
        assert scorer.score(f"you {word} there")[0] >= 0.7, word
    for word in ("ounce", "r4sc4l", "12*34", "***", "_", "kn*v"):
        assert scorer.score(f"one {word} there") == (0.0, 0), word


def test_stems_and_context():
    scorer = ToxicityScorer(Lexicon({"rascal": 0.95, "knav*": 0.95}, innocent=frozenset({"rascals"})))
    assert scorer.score("You knavish fellow!")[0] >= 0.7
    assert scorer.score("you rascl")[0] >= 0.7
    assert scorer.score("the rascals") == (0.0, 0)
    assert scorer.score('He said "you rascal" to him')[0] < 0.7
    assert scorer.score(None) == (0.0, 0)


def test_greedy_cover_leaves_out_companions():
    texts = [{"bad", "worse", "copy"}, {"bad", "worse", "copy"}, {"bad", "worse"}, {"bad"}, {"worse"}] * 3
    assert choose_terms(texts, least=4)[:2] == ["worse", "bad"]


def test_learned_lexicon_and_odd_rows(spark):
    # Made-up texts with mild insults, labelled for the test.
    rows = [(i, f"this is text number {i} and you {'rascal' if i % 4 == 0 else 'reader'} know it", int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = learn_lexicon(labelled.drop("toxic"), labelled.drop("text"))
    assert list(lexicon.weights) == ["rascal"]
    docs = spark.createDataFrame([(1, None, "x"), (None, "", "x"), (2, "you rascal " * 5000, "x"), (3, "fine", "x")], "doc_id long, text string, score string")
    got = {r["doc_id"]: r["score"] for r in add_toxicity(docs, lexicon).collect()}
    assert got[1] == got[None] == got[3] == 0 and 0.7 <= got[2] <= 1
    assert learn_lexicon(docs.limit(0), labelled.drop("text")).weights == {}


def test_rare_terms_are_learned_and_copies_are_not(spark):
    # Made-up texts: 40 invented insults, each in 1 of 40 toxic texts, and a toxic text copied 30 times.
    chance = random.Random(6)
    plain = ["".join(chance.choice("aeioubdklmnprst") for _ in range(7)) for _ in range(300)]
    insults = ["".join(chance.choice("vwxyzq") for _ in range(8)) for _ in range(40)]
    rows = [(" ".join(chance.choices(plain, k=20)), 0) for _ in range(4000)]
    rows += [(" ".join([*chance.choices(plain, k=20), insults[i % 40]]), 1) for i in range(1000)]
    copied = [f"companion{chr(97 + i)}" for i in range(26)] * 3
    rows += [(" ".join([*copied, insults[0], str(i)]), 1) for i in range(30)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    scorer = ToxicityScorer(learn_lexicon(docs.drop("toxic"), docs.drop("text")))
    assert [word for word in insults if scorer.score(word)[0] < 0.7] == []
    assert scorer.score(" ".join(copied)) == (0.0, 0)


@pytest.fixture(scope="module")
def languages(spark):
    words = {
        "en": "the house stands near the river and there they were waiting with others".split(),
        "de": "das Haus steht nahe dem Fluss und dort warteten sie zusammen mit anderen".split(),
        "fr": "la maison se trouve près de la rivière où ils attendaient avec les autres".split(),
    }
    rows = [(i, " ".join(w[(i * 7 + j * j) % len(w)] for j in range(30)), lang) for i in range(90) for lang, w in words.items()]
    return learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_languages_and_odd_texts(spark, languages):
    texts = ["They were waiting near the house", "dort warteten sie", "avec les autres", None, "", "12 34 !?", "漢字", "the " * 40000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(docs, languages).collect()}
    assert [got[i][0] for i in (0, 1, 2, 7)] == ["en", "de", "fr", "en"]
    assert [got[i] for i in (3, 4, 5)] == [("und", 0.0)] * 3
    assert got[6][0] in ("de", "en", "fr")
    nothing = learn_languages(docs.selectExpr("doc_id", "text", "cast(null as string) lang"))
    assert {r["lang_pred"] for r in identify_languages(docs, nothing).collect()} == {"und"}
    assert identify_languages(docs.limit(0), languages).count() == 0


def test_languages_with_one_text_each(spark):
    header = "this licence grants the right to copy and to change the work " * 80
    rows = [
        (1, header + "das Haus steht nahe dem Fluss", "de"),
        (2, header + "la maison se trouve ici", "fr"),
        (3, "quick brown fox jumps", "en"),  # no n-gram occurs twice
    ]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(1, "Haus steht nahe"), (2, "maison se trouve"), (3, "brown fox jumps")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, model).collect()} == {1: "de", 2: "fr", 3: "en"}


def test_scoring_frees_what_another_step_kept(spark):
    """Workers serve one step after another, and their memory must not add up."""

    def left(batches):
        for batch in batches:
            worker_cache("tokens").setdefault("kept", []).append(1)
            worker_cache("toxicity")
            yield pa.RecordBatch.from_pydict({"n": [len(worker_cache("tokens"))] * batch.num_rows})

    assert {r["n"] for r in spark.range(4).mapInArrow(left, "n long").collect()} == {0}
