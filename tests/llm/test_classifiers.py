"""Language and toxicity on invented words: held-out accuracy and odd rows."""

import pyarrow as pa
import pytest

from lendflow.llm.language_id import identify_languages, learn_languages
from lendflow.llm.toxicity import TOXIC, ToxicityModel, Windows, learn_toxicity, score_toxicity
from lendflow.llm.words import ALPHANUMERIC, split_words

SYLLABLES = {"aa": ["ka", "to", "mi", "re", "lu"], "bb": ["sch", "ung", "ein", "ber", "ög"], "cc": ["ção", "nha", "lho", "per", "ou"]}


def text(rng, lang, n=60, extra=()):
    words = ["".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n)]
    for word in extra:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def test_languages(spark, rng):
    rows = [(text(rng, lang), lang) for lang in SYLLABLES for _ in range(60)]
    model = learn_languages(spark.createDataFrame(rows + [(None, "aa"), ("", "bb"), ("x", None)], "text string, lang string"))
    odd = [None, "", "123 — !", "漢字", "zq xw vv jj " * 20]
    docs = spark.createDataFrame([(text(rng, lang), lang) for lang in SYLLABLES for _ in range(20)] + [(t, None) for t in odd], "text string, score string")
    got = identify_languages(docs, model).collect()
    assert [r.lang_pred for r in got[:60]] == [lang for lang in SYLLABLES for _ in range(20)]
    assert [r.lang_pred for r in got[60:63]] == ["und"] * 3 and got[63].lang_pred in SYLLABLES and got[64].lang_pred in SYLLABLES
    assert not got[64].known and sum(r.known for r in got[:60]) > 50 and all(0 <= r.score <= 1 for r in got)
    assert learn_languages(docs.selectExpr("text", "score AS lang").limit(0)) is None
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}


@pytest.fixture(scope="module")
def insults():
    # Invented words that mark the made-up toxic texts of this test.
    return ["grolk", "fliptard", "zwonker", "drubbish"]


def test_toxicity(spark, rng, insults):
    def make(n, toxic):
        return [(text(rng, rng.choice(list(SYLLABLES)), extra=rng.sample(insults, 2) if toxic else ()), int(toxic)) for _ in range(n)]

    def learn(rows):
        table = spark.createDataFrame([(i, t, x) for i, (t, x) in enumerate(rows)], "doc_id long, text string, toxic int")
        return learn_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))

    model = learn(make(150, True) + make(500, False) + [(None, 1), ("", 0), ("x", None)])
    held_out = make(40, True) + make(200, False) + [(None, 0), ("", 0), ("12 !", 0)]
    got = score_toxicity(spark.createDataFrame(held_out, "text string, toxic int"), model).collect()
    assert sum(r.predicted != r.toxic for r in got) <= 5
    assert all(r.predicted == (r.score >= 0.7) and 0 <= r.score <= 1 for r in got) and [r.score for r in got[-3:]] == [0, 0, 0]
    assert learn([("a", 0)]) is None
    assert score_toxicity(spark.createDataFrame(held_out[:3], "text string, toxic int"), None).first().predicted == 0


def test_toxicity_from_repeated_weak_signs(rng, insults):
    # Made-up texts: the toxic ones hold four words that begin like an insult, one ordinary text in thirty holds a single one.
    def make(n, signs):
        return [text(rng, "aa", extra=[rng.choice(insults) + rng.choice(["ka", "to", "mi"]) * rng.randint(1, 3) for _ in range(signs(i))]) for i in range(n)]

    toxic, ordinary = (lambda i: 4), (lambda i: i % 30 == 0)
    model = ToxicityModel(make(200, toxic), make(900, ordinary))
    found, false = (model.score(split_words(pa.array(make(300, signs)), ALPHANUMERIC, lower=True)) >= TOXIC for signs in (toxic, ordinary))
    assert found.sum() >= 290 and false.sum() <= 3


def test_all_of_a_large_dictionary_is_searched(rng):
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = list({"".join(rng.choices(letters, k=9)).encode(): None for _ in range(10_000)})
    windows = Windows(b" ".join(words[:6_000]), b" ".join(words[6_000:]))
    assert min(windows(w)[1] for w in words[6_000:]) >= 3
    assert max(windows(w)[0] for w in words[:6_000]) < min(windows(w)[0] for w in words[6_000:])


def test_classifiers_on_empty_tables_repeated_rows_and_ties(spark, rng, insults):
    same = [text(rng, "aa") for _ in range(30)]
    languages = learn_languages(spark.createDataFrame([(t, lang) for t in same for lang in ("bb", "aa")], "text string, lang string"))
    toxicity = ToxicityModel([text(rng, "aa", extra=insults) for _ in range(60)], [text(rng, "aa") for _ in range(200)])
    docs = spark.createDataFrame([(same[0] + " " + " ".join(insults),)] * 3, "text string")
    assert {r.lang_pred for r in identify_languages(docs, languages).collect()} == {"aa"}
    scores = [r.score for r in score_toxicity(docs, toxicity).collect()]
    assert len(scores) == 3 and len(set(scores)) == 1 and scores[0] > 0
    assert identify_languages(docs.limit(0), languages).count() == score_toxicity(docs.limit(0), toxicity).count() == 0
