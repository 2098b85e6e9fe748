"""Scores don't depend on other rows, and quotation is told from abuse.  All texts are made up for the tests."""

import random

import numpy as np
import pytest

from webtrail.llm.quality import ByteNetwork, byte_inputs
from webtrail.llm.toxicity import ToxicityModel, plain_quotes


def as_block(texts):
    data = [np.frombuffer(text.encode(), np.uint8) for text in texts]
    return np.concatenate(data), np.concatenate([[0], np.cumsum([len(text) for text in data])])


def direct_response(net, text):
    """Filter responses of one text, byte by byte."""
    inputs = byte_inputs(*as_block([text]))
    padded = [*inputs, *[None] * 4]
    return np.array([sum(net.filters[i][byte] for i, byte in enumerate(padded[at : at + 5]) if byte is not None) for at in range(len(inputs))])


def test_quality_of_a_text_is_the_same_alone_and_among_others():
    pick = random.Random(6)
    texts = ["".join(pick.choices("abcdef !%é\n", k=pick.choice([0, 1, 2, 3, 4, 5, 127, 128, 129, 300, 900]))) for _ in range(80)]
    net = ByteNetwork.learn([(text, i % 2) for i, text in enumerate(texts) if text], epochs=2)
    alone = np.concatenate([net.scores(*as_block([text])) for text in texts])
    for order in (range(80), pick.sample(range(80), 80)):
        assert np.allclose(net.scores(*as_block([texts[i] for i in order])), alone[list(order)], atol=1e-6)
    data, bounds = as_block(texts)
    response = net._pooled(byte_inputs(data, bounds), bounds)[0]
    for text, start, end in zip(texts, bounds[:-1], bounds[1:], strict=True):
        if end - start > 4:
            assert np.allclose(response[start : end - 4], direct_response(net, text)[:-4], atol=1e-5)


@pytest.fixture(scope="module")
def model():
    pick = random.Random(7)
    words = "the house was old and nobody had lived there since la maison était vide старый дом стоял пустым у реки".split()
    say = lambda *extra: " ".join([*pick.choices(words, k=8), *extra, *pick.choices(words, k=8)])
    sample = [(say(), 0) for _ in range(200)] + [(say(term), 1) for term in ("blorgface", "crétinard", "дурачина") for _ in range(30)]
    return ToxicityModel.learn(sample)


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("you blorgface go home", True),
        ("tu es un crétinard l’ami", True),
        ("ты просто дурачина и всё", True),
        ("d’abord crétinard c’est tout", True),
        ("She said “blorgface” and was sorry", False),
        ("She said ‘blorgface’ and was sorry", False),
        ("Il a écrit « crétinard » au mur", False),
        ("Он написал «дурачина» на стене", False),
        ("Er schrieb „blorgface“ an die Wand", False),
    ],
)
def test_quotation_and_abuse(model, text, toxic):
    assert (model.scores(*as_block([text]))[0] >= 0.5) == toxic


def test_quotation_marks_become_plain():
    text = "«a» “b” ‘c’ don’t л ë"
    assert plain_quotes(np.frombuffer(text.encode(), np.uint8)).tobytes().decode() == '""a"" """b""" """c""" don\'\'\'t л ë'
    for short in ("", "a", "«"):
        assert len(plain_quotes(np.frombuffer(short.encode(), np.uint8))) == len(short.encode())
