"""What is found in a text does not depend on the texts around it; the texts are made up for the test."""

import numpy as np
import pyarrow as pa

from kerbside.llm import mixing, toxicity
from kerbside.llm.words import words_of


def test_a_text_is_judged_alone():
    texts = ["blorpish", "blorpish blorpish grum", "", "grum", "grum"]
    together = next(words_of(pa.array(texts)))
    for i, text in enumerate(texts):
        alone = next(words_of(pa.array([text])))
        own = slice(together.first[i], together.first[i + 1])
        assert (toxicity._features(together)[:, own] == toxicity._features(alone)).all()
        assert np.allclose(mixing._style(together)[i], mixing._style(alone)[0])
