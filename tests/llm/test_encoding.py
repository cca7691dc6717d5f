"""Token ids against the tokenizers library, on texts made up for the tests."""

from wayline.llm.encoding import Encoder
from wayline.llm.queries import vocabulary


def test_marks_after_letters_do_not_make_new_words():
    encoder, sent = Encoder(vocabulary()), []
    word_ids = encoder._word_ids
    encoder._word_ids = lambda words: sent.extend(words) or word_ids(words)
    texts = ["Harbour harbour, harbour%%% harbour.$$$ harbour? naïveté naïveté! naïveté;", "İ, ª. ß: 中, x?!y 's, it's. don't! a1, (b). <|endoftext|>. <|x|>, ,. é, ŉ! Σ."]
    assert encoder.encode([t.encode() for t in texts]) == encoder._ids(texts)
    assert sum(w.startswith((b"harbour", "naïveté".encode())) for w in sent) == 2
