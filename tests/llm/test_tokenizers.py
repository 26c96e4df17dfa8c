"""Token ids for packing, against those of whole texts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rivulet.llm.packing import END_OF_DOCUMENT, WordTokens

TEXTS = ["", None, "Hello world, again.", "  two  spaces\tand\na line ", "3.14 is (nearly) pi; isn't it?", "naïve café 中文 🙂", "the " * 3000]


@pytest.mark.parametrize("name, parted", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_ids_are_those_of_the_whole_text(name, parted):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    words, whole = WordTokens(path), Tokenizer.from_file(path)
    assert words.parted == parted
    for text, ids in zip(TEXTS, words.encode(pa.array(TEXTS)).to_pylist()):
        assert np.frombuffer(ids, "<u4").tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, END_OF_DOCUMENT]
