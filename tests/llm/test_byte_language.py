"""Language naming: slopes, held-out accuracy and odd rows. All texts are made up."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from churnspark.llm import byte_language as bl

WORDS = {
    "aa": "tor nagel brust stein wasser haus unter licht".split(),
    "bb": "la casa monte sole acqua vento mare libro".split(),
    "cc": "kuu talo vesi meri tuuli yö järvi kivi".split(),
}


def made_texts(seed, count, words):
    rng = np.random.default_rng(seed)
    return [(lang, " ".join(rng.choice(WORDS[lang], words))) for lang in WORDS for _ in range(count)]


def test_slopes_equal_differences():
    rng = np.random.default_rng(0)
    net = bl.ByteNetwork(
        ["aa", "bb"], [(rng.normal(0, 0.3, (9, 257)).astype("f4"), rng.normal(0, 0.3, (9, 3)).astype("f4")) for _ in "fb"],
        rng.normal(0, 0.3, (2, 6)).astype("f4"), np.zeros(2, "f4"))
    windows = rng.integers(0, 6, (7, 5))
    windows[5:, 2] = bl.END
    language = np.array([0, 1, 1, 0, 1])
    _, slopes = bl.slopes(net, windows, language)
    for weights, slope in zip(net.weights, slopes):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before, losses = weights[at], []
        for step in (0.01, -0.01):
            weights[at] = before + step
            losses.append(bl.slopes(net, windows, language)[0])
        weights[at] = before
        assert abs((losses[0] - losses[1]) / 0.02 - slope[at]) < 1e-3


def test_chances_do_not_depend_on_the_other_texts():
    langs, texts = zip(*made_texts(1, 20, 12))
    net = bl.train_network([t.encode() for t in texts], list(langs), steps=20)
    many = pd.Series([*texts, None, "", "casa " * 40_000])
    together = bl.pooled_chances(net, many)
    alone = np.concatenate([bl.pooled_chances(net, many[i:i + 1]) for i in range(len(many))])
    assert np.allclose(together, alone, atol=1e-5)
    assert np.allclose(together.sum(1), [1] * 60 + [0, 0, 1], atol=1e-4)


def test_held_out_texts_and_odd_rows(spark):
    rows = [(i, lang, text, "x") for i, (lang, text) in enumerate(made_texts(2, 60, 30))]
    columns = "doc_id bigint, lang string, text string, found string"
    net = bl.fit_language(spark.createDataFrame(rows + [(900, None, "casa", ""), (901, "aa", None, "")], columns), steps=150)
    assert net.languages == ["aa", "bb", "cc"]
    others = [(i, lang, text, "x") for i, (lang, text) in enumerate(made_texts(3, 30, 10))]
    odd = [(900, "und", None, ""), (901, "und", "", ""), (902, "und", "12 .. 3!", ""), (903, "bb", "casa mare " * 30_000, "")]
    table = spark.createDataFrame(others + odd, columns)
    found = table.select("lang", bl.language(F.col("text"), net).alias("n")).collect()
    assert np.mean([r["lang"] == r["n"]["lang"] for r in found]) > 0.97
    assert [r["n"]["lang"] for r in found[-4:]] == ["und", "und", "und", "bb"]
    assert all(0 <= r["n"]["score"] <= 1 for r in found)


def test_without_known_languages_all_is_undetermined(spark):
    empty = spark.createDataFrame([], "doc_id bigint, lang string, text string")
    assert bl.fit_language(empty) is None
    one = spark.createDataFrame([(1, None, "casa")], empty.schema)
    assert one.select(bl.language(F.col("text"), bl.fit_language(one)).alias("n")).first()["n"]["lang"] == "und"
