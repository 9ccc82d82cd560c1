"""Test word tokenization and hashing against pure Python equivalents."""

from hypothesis import given
from hypothesis import strategies as st

from outturn.llm.words import Words, window_hashes

TEXTS = st.lists(st.text("aaab\x00é \n", max_size=60).map(str.encode), max_size=6)


@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = Words(texts)
    actual = [words.data[start:end] for start, end in zip(words.starts, words.ends)]
    assert actual == [word for text in texts for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in texts]


@given(TEXTS, st.integers(1, 7))
def test_window_hashes_match_iff_words_match(texts, window_size):
    words = b" ".join(texts).split()
    windows = [
        tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)
    ]
    hashes = window_hashes(Words(texts).hashes(), window_size).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_word_hash_depends_on_every_byte():
    words = [
        b"a" * prefix_len + b"b" + b"a" * suffix_len
        for prefix_len in range(30)
        for suffix_len in range(30)
    ]
    assert len(set(Words(words).hashes())) == len(words)
