"""Correspondence of two tokenizers' tokens against plain comparisons of byte ranges."""

from __future__ import annotations

import io
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import Row

from vitrine.llm import encoding, token_alignment

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = {
    1: "The quick brown fox jumps over the lazy dog, unbelievably.\n\n  Twice!",
    2: "Größe: 12 m² — naïve 　 日本語 <|endoftext|></s> \x00\x1c",
    3: "same words, same words, same words",
    4: "same words, same words, same words",
    5: "a ▁ of its own is no blank",
    6: "",
    7: None,
    8: "   ",
    9: "x" + "\n" * 120_000 + "y",
}


@pytest.fixture(scope="module")
def encoders():
    return encoding.ByteRanks(encoding.ByteRanks.read(RANKS)), encoding.Pieces(encoding.Pieces.read(PIECES))


def plain(encoders, text):
    """Ids of both, groups as text, and links, from the byte range of every token."""
    sides = []
    for encoder in encoders if text else ():
        spans, at = [], 0
        for token in encoder.encode(" " + text):
            spans.append((token, at, at := at + len(encoder.tokens[token])))
        sides.append(spans)
    if not text or any(b"".join(e.tokens[t] for t, _, _ in s) != (" " + text).encode() for e, s in zip(encoders, sides)):
        return [], [], "", []
    a, b = sides
    links, first = [], 0
    for token, start, end in a:
        while b[first][2] <= start:
            first += 1
        k = first
        while k < len(b) and b[k][1] < end:
            links.append((token, b[k][0]))
            k += 1
    groups, ends = [], sorted({e for _, _, e in a} & {e for _, _, e in b})
    rest = [list(a), list(b)]
    for end in ends:
        ids = []
        for side in rest:
            n = next(k for k, span in enumerate(side) if span[2] == end) + 1
            ids.append(",".join(str(t) for t, _, _ in side[:n]))
            del side[:n]
        groups.append("|".join(ids))
    return a, b, ";".join(groups), links


@pytest.mark.parametrize("small", [0, 3_000_000])
def test_alignment_matches_byte_ranges(spark, encoders, small):
    rows = [(i, t, "x", "y") for i, t in [*TEXTS.items(), (None, "same words"), (3, "twice the same id")]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row string, n string").repartition(3)
    found = token_alignment.link_strength(token_alignment.align_texts(docs, RANKS, PIECES), small).collect()
    expected = {(i, t): plain(encoders, t) for i, t, _, _ in rows}
    count = Counter(link for *_, links in expected.values() for link in links)
    best = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    assert sorted(map(str, found)) == sorted(
        str(Row(**{
            "doc_id": i, "n_a": len(a), "n_b": len(b), "n_groups": len(groups.split(";")) if groups else 0, "groups": groups,
            "n_links": len(links), "n_best": sum(count[x] == best[x[1]] for x in links), "count_sum": sum(count[x] for x in links),
        })) for (i, _), (a, b, groups, links) in expected.items()
    )
    assert expected[5, TEXTS[5]][3] == []
    nothing = token_alignment.align_texts(docs.limit(0), RANKS, PIECES)
    assert token_alignment.link_strength(nothing).count() == 0


def assert_aligned(encoders, texts):
    found = token_alignment.Aligner(*encoders).align(pa.array(texts, pa.string()))
    for text, n_a, n_b, n_groups, groups, links, times in zip(texts, *(column.to_pylist() for column in found), strict=True):
        a, b, expected, pairs = plain(encoders, text)
        assert (n_a, n_b, n_groups, groups) == (len(a), len(b), len(expected.split(";")) if expected else 0, expected), text
        assert list(zip(links, times)) == sorted(Counter(x << 32 | y for x, y in pairs).items()), text


def test_words_align_as_in_their_texts(encoders):
    rng = random.Random(5)
    # Made-up texts with white space of all kinds between, before and after words.
    parts = ["a", "the", "é", "日", "😀", "’", "'s", "1", ".", "▁", *"    \n\t\x00\x1c\x7f\x85\xa0\u2003\u200b\u3000\u0301"]
    assert_aligned(encoders, ["", None, *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000))])
    assert_aligned(encoders, [None])
    assert_aligned(encoders, [])


def test_repeated_words_are_encoded_once(encoders):
    seen = []

    class Counting:
        def __init__(self, encoder):
            self.encoder, self.tokens, self.cross_words = encoder, encoder.tokens, False

        def encode(self, text):
            seen.append(len(text))
            return self.encoder.encode(text)

    texts = [f"the same words again and again, but {k % 7} times" for k in range(1000)]
    token_alignment.Aligner(*map(Counting, encoders)).align(pa.array(texts))
    assert sum(seen) < 4 * len(texts[0])


def test_tokens_may_reach_over_words(encoders):
    import sentencepiece

    model = io.BytesIO()
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(["of the end of the day", "in the end of the week"] * 20), model_writer=model, vocab_size=300,
        model_type="bpe", split_by_whitespace=False, byte_fallback=True, normalization_rule_name="identity",
        remove_extra_whitespaces=False, hard_vocab_limit=False, minloglevel=2,
    )
    pieces = encoding.Pieces(model.getvalue())
    assert pieces.cross_words and not encoders[1].cross_words
    assert_aligned((encoders[0], pieces), ["of the end of the day", "the end", "in the end  of the week "])


def test_long_texts_encode_like_whole_ones(encoders):
    text = " Words, and 12 more: " + "the fox’s den  is\nwarm " * 300
    for encoder in encoders:
        parts = [encoder.encode(part) for part in encoding.before_words(text, 50)]
        assert len(parts) > 50 and sum(parts, []) == encoder.encode(text)


@pytest.mark.parametrize("tail", ["", "y", "."])
@pytest.mark.parametrize("gap", [" ", "\n", " \t"])
def test_long_gaps_encode_like_short_ones(encoders, gap, tail):
    ranks = encoders[0]
    text = "x" + gap * 110_000 + tail
    assert ranks.encode(text) == ranks._words.encode_ordinary(text)
    assert b"".join(map(ranks.tokens.__getitem__, ranks.encode("x" + gap * 1_100_000 + tail))).decode() == "x" + gap * 1_100_000 + tail
