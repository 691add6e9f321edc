import hashlib
import random

import numpy as np
import pytest
import tiktoken

from corpus import prose
from shoplayer.llm.byte_bpe import SPLIT, Encoder, default_ranks, encode_documents


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=default_ranks(), special_tokens={})


def test_ids_equal_the_library_on_random_unicode(library):
    rng = random.Random(4)
    letters = "aest  \n\t'ÉéßÑ12٣　 漢字\U0001f600\x1c\x85.,#-" + "thing" * 3
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(3000)]
    texts += ["".join(chr(c) for c in range(k, k + 400) if not 0xD800 <= c < 0xE000) for k in range(0, 0x3400, 400)]
    texts += ["a" * 3000, "ab" * 700, " " * 900, "<|endoftext|>", prose(5, 500)]
    encoder = Encoder(default_ranks())
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == library.encode_ordinary(text), repr(text)
        assert encoder.decode(ids) == text.encode()


def test_documents(odd, none, library):
    found = encode_documents(odd, default_ranks()).collect()
    assert len(found) == odd.count()
    for r in found:
        ids = library.encode_ordinary(r.text or "")
        assert r.encoded.ids == ids and r.encoded.n_tokens == len(ids)
        assert r.encoded.ids_sha256 == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert r.encoded.decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
    assert encode_documents(none, default_ranks()).count() == 0
