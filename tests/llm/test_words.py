import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.words import WORDS_AND_PUNCTUATION, TokenizedTexts, batch_texts

WORD_PATTERN = r"[0-9A-Za-z\x80-\U0010ffff]+"


@settings(deadline=None)
@given(st.lists(st.text("aB9 ,\n\0é語😀", max_size=40), max_size=5))
def test_tokens_hashes_and_spans_match_reference_regex(texts):
    tokens = TokenizedTexts([text.encode() for text in texts])
    matches_by_text = [list(re.finditer(WORD_PATTERN, text)) for text in texts]
    expected = [
        match[0].encode().lower() for matches in matches_by_text for match in matches
    ]
    assert tokens.to_arrow().to_pylist() == expected
    assert tokens.counts.tolist() == list(map(len, matches_by_text))
    hashes = tokens.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )
    for text_index, matches in enumerate(matches_by_text):
        if matches:
            spans = tokens.character_spans(
                text_index, [(n, n + 1) for n in range(len(matches))]
            )
            assert spans == [list(match.span()) for match in matches]


def test_stem_hash_uses_word_prefix():
    painter_hash, painting_hash, pair_hash = TokenizedTexts(
        [b"painter PAINTING pair"]
    ).hashes(5)
    assert painter_hash == painting_hash != pair_hash


def test_tokenizes_punctuation_when_enabled():
    assert TokenizedTexts(
        [b"Hi!!  a|b"], WORDS_AND_PUNCTUATION
    ).to_arrow().to_pylist() == [b"hi", b"!!", b"a", b"|", b"b"]


def test_batching_preserves_order_without_splitting_texts():
    assert list(batch_texts(pa.array([b"abcde", b"", b"a", b"bc", b"d"]), 3)) == [
        [b"abcde"],
        [b"", b"a", b"bc"],
        [b"d"],
    ]
