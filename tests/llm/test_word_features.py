"""Word features of the language model. All texts are made up for the tests."""

import math
import random

import numpy as np
import pytest

from encore.llm import language_model
from encore.llm.language_model import OWN
from encore.llm.word_features import CELL_BITS, CELLS, cells, log_odds


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


@pytest.fixture(scope="module")
def model(spark):
    # "left17" is always followed by "right17": only the words themselves tell, not their endings.
    rng = random.Random(7)
    pairs = [[f"left{n}x right{n}y" for n in rng.choices(range(100), k=30)] for _ in range(300)]
    return language_model.train(docs_of(spark, [" ".join(p) for p in pairs]))


def test_probabilities_of_all_words_add_up_to_one(model):
    vocabulary = model.vocabulary
    counted = vocabulary.counts.toPandas()
    # One unknown word for each cell of the shared classes.
    cell, kind = (a.ravel() for a in np.meshgrid(np.arange(CELLS), np.arange(OWN)))
    unknown = ((cell.astype(np.uint64) << np.uint64(64 - CELL_BITS)) + np.uint64(12345)).view(np.int64)
    words = np.concatenate([counted["token"], unknown])
    kinds = np.concatenate([counted["kind"], kind])
    seen = np.concatenate([counted["n"], np.zeros(unknown.size)])
    for before, last in [(0, 0), (words[3], words[5]), (words[7], words[7]), (99, words[2])]:
        tokens = np.stack([np.full(words.size, before), np.full(words.size, last), words], 1).ravel()
        shown = np.stack([np.zeros_like(kinds), np.zeros_like(kinds), kinds], 1).ravel()
        context = language_model.words_in_context(vocabulary, tokens, shown, np.arange(0, tokens.size, 3))
        chance = np.exp(model.words.log_probabilities(context))[2::3]
        shares = (seen + 1) / vocabulary.cell_size[context.classes[2::3], cells(words)]
        total = np.where(context.rare[2::3], chance * shares, chance).sum()
        assert total == pytest.approx(1, abs=1e-3)


def test_word_order_counts_among_words_of_one_class(spark, model):
    texts = ["left17x right17y left55x right55y", "left17x right55y left55x right17y"]
    right, swapped = (r.score for r in language_model.score(docs_of(spark, texts), model).orderBy("doc_id").collect())
    assert right > swapped + 0.5


def test_log_odds_lead_to_the_shares():
    shares = np.array([[1.0, 2.0, 3.0, 10.0]])
    odds = log_odds(shares)[0]
    second = 1 / (1 + math.exp(-odds[1]))
    assert second == pytest.approx(13 / 16)
    assert second / (1 + math.exp(-odds[3])) == pytest.approx(10 / 16)
    assert (1 - second) / (1 + math.exp(odds[2])) == pytest.approx(1 / 16)
