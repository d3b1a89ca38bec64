import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from tests.llm.corpus import ODD, frame, prose, rows
from tillhouse.llm.byte_pairs import SPLIT, Vocabulary, token_digests, tokenizer_file


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return Vocabulary.read(tokenizer_file())


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=vocabulary.whole, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(vocabulary, reference):
    draw = random.Random(2)
    letters = "ab 's\x1c\x1f\x85\xa0​　\n\r\té漢字😀１²Ⅷͅ‍"
    texts = [*ODD, prose(1, 400), prose(2, 400, "de"), "a" * 3000, "ab" * 1500, " " * 999, "don't they'll",
             *("".join(draw.choice(letters) for _ in range(40)) for _ in range(300))]
    encoded = vocabulary.encode(texts)
    for text, ids in zip(texts, encoded):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text or "")
    assert vocabulary.decode(encoded) == [(t or "").encode() for t in texts]


def test_digests(spark, vocabulary, reference):
    got = {r.doc_id: r for r in token_digests(frame(spark, rows(*ODD)), vocabulary).collect()}
    for i, text in enumerate(ODD):
        ids = np.array(reference.encode_ordinary(text or ""), "<u4")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert token_digests(frame(spark, []), vocabulary).count() == 0
