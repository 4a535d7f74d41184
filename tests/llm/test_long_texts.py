"""Very long texts are read in parts, with the same results as in one piece."""

import os

import numpy as np
import pytest

from valustream.llm import language, line_crf, packing, repeats


def test_letter_grams_of_parts_equal_those_of_the_whole(monkeypatch):
    text = "Hello wörld, ab c " * 300 + "x" * 900 + " 中文字"
    whole = language.gram_counts(text)
    monkeypatch.setattr(language, "SLICE", 77)
    parts = language.gram_counts(text)
    assert (whole[0] == parts[0]).all() and (whole[1] == parts[1]).all()


def test_line_quality_of_parts_equals_that_of_the_whole(monkeypatch):
    rng = np.random.default_rng(3)
    field = line_crf.LineField(rng.normal(size=line_crf.FEATURES), rng.normal(size=(2, 2)), 0.25)
    texts = ["\n".join(f"{'word ' * rng.integers(1, 9)}{i % 7} |" for i in range(n)) for n in (1, 300, 40, 2, 41)] + [None, "", " \n "]
    whole = field.quality(texts)
    monkeypatch.setattr(line_crf, "LINES_AT_ONCE", 7)
    assert field.quality(texts) == pytest.approx(whole)
    assert whole[-3:].tolist() == [0.25] * 3


def test_a_text_of_many_short_lines_is_scored():
    field = line_crf.LineField(np.full(line_crf.FEATURES, 0.01), np.eye(2), 0.5)
    score = field.quality(["a b\n" * 200_000, "short"])
    assert ((score > 0) & (score < 1)).all()


def test_texts_are_encoded_alike_whatever_is_remembered(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["One two, three.", None, "two Ünï. four", "", "<|endoftext|> one", "five five six."] * 3
    whole = packing.WordTokens(path).encode(texts, 2)
    monkeypatch.setattr(packing, "REMEMBERED_PIECES", 3)
    small = packing.WordTokens(path)
    assert [small.encode([t], 2)[0] for t in texts] == whole


@pytest.mark.parametrize("start,end,kept", [(1, 3, "ab"), (1, 2, "aöb"), (2, 4, "aö"), (0, 4, ""), (0, 2, "öb"), (2, 3, "aöb")])
def test_cuts_leave_whole_letters(start, end, kept):
    raw = "aöb".encode()
    start, end = repeats._whole_letters(raw, start, end)
    assert (raw[:start] + raw[end:]).decode() == kept
