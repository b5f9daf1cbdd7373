"""How the tokens of two tokenizers correspond, in each text and over a whole corpus.

Both tokenizers cut the same bytes. Where tokens of both end at the same byte, the text falls into
groups of tokens that correspond; within a group, a token of one is linked to those of the other
that it overlaps. No token reaches from one word into the next, and most words occur again and again.
So texts are split before words, the distinct words of many texts are encoded and aligned once, and
each text is put together from its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.encoding import ByteRanks, Pieces, after_space, before_words, word_starts
from vitrine.operators.joins import lookup_join
from vitrine.session import new_work_dir

#: Bytes of text whose words are aligned together; a longer text is not cut.
_TOGETHER = 8 << 20
_aligners: dict[tuple[str, str], "Aligner"] = {}
_ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, groups string, links array<bigint>, times array<int>"


def strings(ends: np.ndarray, data: np.ndarray, kind: pa.DataType = pa.string()) -> pa.Array:
    """The strings of ``data`` between neighbouring ``ends``."""
    return pa.Array.from_buffers(kind, len(ends) - 1, [None, pa.array(ends, pa.int32()).buffers()[1], pa.py_buffer(data)])


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``texts`` begins, with the end of the last one, and the bytes of all."""
    ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
    return ends, np.frombuffer(texts.buffers()[2] or b"", np.uint8)


class Aligner:
    """Aligns texts by the tokens of two vocabularies, given as the bytes of each id."""

    def __init__(self, ranks: ByteRanks, pieces: Pieces) -> None:
        self.encoders = ranks, pieces
        self.sizes = [np.array([len(t) for t in e.tokens]) for e in self.encoders]
        ids = [str(k) for k in range(max(map(len, self.sizes)))]
        self.width = len(ids[-1])
        self.digits = np.array([k.rjust(self.width) for k in ids], "S").view(np.uint8).reshape(-1, self.width)

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids of both tokenizers, or nothing if they do not give back the bytes of ``text``."""
        ids = tuple(e.encode(text) for e in self.encoders)
        data = text.encode()
        return ids if all(b"".join(map(e.tokens.__getitem__, i)) == data for e, i in zip(self.encoders, ids)) else None

    def encode_words(self, words: pa.Array, n_joined: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Ids of both tokenizers for all ``words`` that they give back, and which these are.

        The first ``n_joined`` words are encoded as running text, which is faster than one by one.
        """
        starts, data = bytes_of(words)
        ids, kept, at = [], np.ones(len(words), bool), 0
        running = data[: starts[n_joined]].tobytes().decode()
        alone = (word.as_py().decode() for word in words[n_joined:])
        for part in chain(before_words(running, 1 << 16) if running else (), alone):
            end = int(np.searchsorted(starts, starts[at] + len(part.encode())))
            found = [self.encode(part)]
            if found[0] is None:
                found = [self.encode(word.as_py().decode()) for word in words[at:end]]
                kept[at:end] = [f is not None for f in found]
            ids += [tuple(np.array(i, np.int64) for i in f) for f in found if f]
            at = end
        return [np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*ids) if ids else ((), ()))], kept

    def align_words(self, a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Of words that end at the bytes ``ends``: numbers of tokens of both and of groups, groups as text, and links."""
        end_a, end_b = (np.cumsum(size[ids]) for size, ids in zip(self.sizes, (a, b)))
        mark = np.zeros(ends[-1] + 1, np.int8)
        mark[end_a] = 1
        mark[end_b] += 2
        at = np.flatnonzero(mark)  # each link ends where a token of either ends
        is_a, is_b = mark[at] & 1, mark[at] >> 1
        links = a[np.cumsum(is_a, dtype=np.int64) - is_a] << 32 | b[np.cumsum(is_b, dtype=np.int64) - is_b]
        groups = at[mark[at] == 3]
        n_a, n_b, n_groups, n_links = (np.searchsorted(x, ends, "right") for x in (end_a, end_b, groups, at))

        # The text has the tokens of A before those of B in each group.
        a_until, b_until = (np.append(0, np.searchsorted(x, groups, "right")) for x in (end_a, end_b))
        place_a = np.arange(len(a)) + b_until[np.searchsorted(groups, end_a)]
        place_b = np.arange(len(b)) + a_until[np.searchsorted(groups, end_b) + 1]
        text = np.empty((len(a) + len(b), self.width + 1), np.uint8)
        for ids, place, end, last in ((a, place_a, end_a, "|"), (b, place_b, end_b, ";")):
            text[place, :-1] = self.digits[ids]
            text[place, -1] = np.where(mark[end] == 3, ord(last), ord(","))
        shown = text != ord(" ")
        text_ends = np.append(0, np.cumsum(shown.sum(1)))[n_a + n_b]
        return (
            np.diff([n_a, n_b, n_groups]), strings(text_ends, text[shown]),
            pa.ListArray.from_arrays(pa.array(n_links, pa.int32()), pa.array(links)),
        )

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """Tokens of both, groups, the groups as text, and the distinct links with how often each occurs, of each text."""
        texts = texts.fill_null("")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        starts, data = bytes_of(texts)
        cross = self.encoders[1].cross_words
        is_start = np.zeros(starts[-1] + 1, bool)
        is_start[starts] = True
        if not cross:
            is_start[word_starts(data[: starts[-1]])] = True
        cuts = np.flatnonzero(is_start)
        coded = strings(cuts, data, pa.binary()).dictionary_encode()

        # Other words can follow those that do not end with white space.
        ends, data = bytes_of(coded.dictionary)
        alone = after_space(data, ends[1:]) | cross
        order = np.argsort(alone, kind="stable")
        (a, b), kept = self.encode_words(coded.dictionary.take(pa.array(order)), int(np.sum(~alone)))
        sizes = np.where(kept, np.diff(ends)[order], 0)
        counts, groups, links = self.align_words(a, b, np.append(0, np.cumsum(sizes)))

        # A text with a word that is not given back has no tokens.
        words = np.argsort(order)[coded.indices.to_numpy()]
        first = np.searchsorted(cuts, starts)
        lost = np.append(0, np.cumsum(~kept[words]))[first]
        n_words = np.diff(first)
        whole = np.diff(lost) == 0
        words = words[np.repeat(whole, n_words)]
        first = np.append(0, np.cumsum(n_words * whole))

        totals = [np.diff(np.append(0, np.cumsum(n[words]))[first]) for n in counts]
        ends, data = bytes_of(groups.take(pa.array(words)))
        found = links.take(pa.array(words))
        link, ends_of_links = found.flatten().to_numpy().copy(), np.append(0, np.cumsum(found.value_lengths()))[first]
        for start, end in zip(ends_of_links, ends_of_links[1:]):
            link[start:end].sort()
        is_new = np.append(True, link[1:] != link[:-1])[: len(link)]
        is_new[ends_of_links[ends_of_links < len(link)]] = True
        new = np.flatnonzero(is_new)
        lists = pa.array(np.searchsorted(new, ends_of_links), pa.int32())
        return [
            *map(pa.array, totals), pc.ascii_rtrim(strings(ends[first], data), ";"),
            pa.ListArray.from_arrays(lists, pa.array(link[new])),
            pa.ListArray.from_arrays(lists, pa.array(np.diff(new, append=len(link)), pa.int32())),
        ]


def align_texts(docs: DataFrame, ranks: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The tokens of every text after a blank by two tokenizers, and how they correspond.

    ``ranks`` is the rank file of tokenizer A, ``pieces`` the model file of B; both are read once and broadcast
    (about a megabyte each). Gives one row per input row, repeated rows too: ``id_col``; the number
    of tokens ``n_a`` and ``n_b`` and of ``groups``; the groups as text, such as ``a1,a2|b1;a3|b2``;
    and the distinct ``links`` as ``a << 32 | b`` with how many ``times`` each occurs. Texts that are null or
    empty, or whose tokens do not give back their bytes, have no tokens. Other columns are not read.
    """
    share = docs.sparkSession.sparkContext.broadcast
    shared = share(ByteRanks.read(ranks)), share(Pieces.read(pieces))
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligners.get((ranks, pieces))  # what one task has aligned serves the next one
        if aligner is None:
            aligner = _aligners[ranks, pieces] = Aligner(ByteRanks(shared[0].value), Pieces(shared[1].value))
        for batch in batches:
            share = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0)) // _TOGETHER
            cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                some = batch.slice(start, end - start)
                found = pa.RecordBatch.from_arrays(
                    [some.column(0), *aligner.align(some.column(1))],
                    names=[id_col, "n_a", "n_b", "n_groups", "groups", "links", "times"],
                )
                for k in range(0, found.num_rows, 1000):  # token lists take more room than their texts
                    yield found.slice(k, 1000)

    return rows.mapInArrow(read, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, {_ALIGNED}")


def link_strength(aligned: DataFrame, small: int = 3_000_000) -> DataFrame:
    """``aligned`` with how common its links are in all of it, instead of the links themselves.

    Adds ``n_links``; ``n_best``, the links whose pair of ids is the most frequent one of its B id, ties
    included; and ``count_sum``, the sum of the frequencies of all links. ``aligned`` is written once to the shared
    folder; up to ``small`` pairs of ids are broadcast, more are joined by a shuffle that splits frequent ones.
    """
    spark, columns = aligned.sparkSession, [c for c in aligned.columns if c not in ("links", "times")]
    path = new_work_dir(spark, "aligned-texts")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    aligned = spark.read.parquet(path)
    links = aligned.select("row", F.explode(F.arrays_zip("links", "times")).alias("l")).select("row", "l.links", "l.times")
    pairs = links.groupBy(F.col("links").alias("pair")).agg(F.sum("times").alias("n")).checkpoint()
    of = lambda pair: F.col(pair).bitwiseAND(F.lit((1 << 32) - 1))
    best = pairs.groupBy(of("pair").alias("b")).agg(F.max("n").alias("most"))
    pairs = pairs.join(F.broadcast(best), of("pair") == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("top"))
    counted = lookup_join(links, pairs, "links", "pair", "inner", row_id=["row", "links"], known_small=pairs.count() <= small)
    sums = counted.groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("top"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("times")).alias("count_sum"),
    )
    zero = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_links", "n_best", "count_sum")]
    return aligned.join(sums, "row", "left").select(*columns, *zero)
